"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "1234 -- 5678",
    "no\u00a0break\u2003nor\x1cthis \x00 nul",
    "İstanbul ÉCOLE Straße 🙂 𝒳 漢字",
    "x" * 70_000,
]


def split_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def generate_text(seed: int, n_words: int, alphabet: str = "aeioustnrlkm") -> str:
    """Generate sentences of random words, one sentence per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"edit{seed}x{edit}"], [words[pos]] * 2, [] if len(words) > 1 else ["z"]]
        )
    return " ".join(words)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with a single language and source, and IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "xx", "web") for doc_id, text in enumerate(texts)],
    )


def labels(spark: SparkSession, values: list[int | None]) -> DataFrame:
    return create_df(spark, "doc_id long, label int", list(enumerate(values)))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with output and temporary columns, plus one whose name needs quoting."""
    default_names = (
        "row",
        "count",
        "n",
        "key",
        "hash",
        "salt",
        "judged",
        "label",
        "rank",
        "Score",
        "a.b c",
    )
    return df.withColumns(
        {name: F.lit("mine") for name in (*default_names, *extra_names)}
    )


def create_edge_case_corpus(spark: SparkSession, *conflicting_names: str) -> DataFrame:
    """Create a corpus of ``EDGE_CASE_TEXTS`` (IDs from 0), a duplicate row, an ID with two texts and an all-null row."""
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(100, generate_text(1, 40), "xx", "web")] * 2 + [
        (101, "first", "xx", "web"),
        (101, "second", "xx", "web"),
    ]
    return with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*rows, (None, None, None, None)]),
        *conflicting_names,
    )
