"""A document quality classifier that uses boosted trees over text statistics."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgecast.llm.arrays import sizes_to_offsets, deduplicate_segments, reduce_segments
from ridgecast.llm.boosting import BoostingParams, BoostedTrees, fit_boosted_trees
from ridgecast.llm.frames import (
    TextChunks,
    sample_labelled_documents,
    to_list_array,
    map_texts,
    list_column_to_matrix,
    columns_to_numpy,
    with_text_columns,
)
from ridgecast.llm.text import TokenizedTexts, to_code_points, spaced_alphabet

CHARACTER_KINDS = (
    "other",
    "letter",
    "capital",
    "digit",
    "space",
    "line_end",
    "sentence_end",
    "pause",
    "symbol",
)
STATISTICS = (
    "words",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "distinct_word_share",
    "echoed_word_share",
    "distinct_trigram_share",
    "repeated_line_share",
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
)


@cache
def _build_character_kind_table() -> np.ndarray:
    kind_by_major_category = {
        "L": "letter",
        "M": "letter",
        "N": "digit",
        "Z": "space",
        "P": "symbol",
        "S": "symbol",
    }
    get_kind_index = cache(
        lambda category: CHARACTER_KINDS.index(
            "capital"
            if category == "Lu"
            else kind_by_major_category.get(category[0], "other")
        )
    )
    table = np.array(
        [
            get_kind_index(unicodedata.category(chr(code_point)))
            for code_point in range(sys.maxunicode + 1)
        ],
        np.uint8,
    )
    for kind, characters in {
        "space": "\t\r",
        "line_end": "\n",
        "sentence_end": ".?。",
        "pause": ",;:，、",
    }.items():
        table[list(map(ord, characters))] = CHARACTER_KINDS.index(kind)
    return table


def _repeated_line_share(text: str) -> float:
    lines = [line for line in text.split("\n") if line]
    return 1 - len(set(lines)) / len(lines) if lines else 0.0


def compute_document_statistics(texts: list[str]) -> np.ndarray:
    """Return a matrix with one row per text and one column per ``STATISTICS`` entry. Word ratios are 0 for texts with no words."""
    words = TokenizedTexts(texts, spaced_alphabet())
    word_counts = words.counts
    divisor = np.maximum(words.counts, 1)
    repeats_previous = words.hashes == np.roll(words.hashes, 1)
    repeats_previous[sizes_to_offsets(word_counts)[:-1][word_counts > 0]] = False
    code_points, sizes = to_code_points(texts)
    n_kinds = len(CHARACTER_KINDS)
    bin_indices = np.repeat(
        np.arange(len(texts)) * n_kinds, sizes
    ) + _build_character_kind_table().take(code_points)
    return np.column_stack(
        [
            word_counts,
            reduce_segments(np.add, words.lengths, word_counts) / divisor,
            reduce_segments(np.maximum, words.lengths, word_counts),
            reduce_segments(np.add, words.lengths <= 3, word_counts) / divisor,
            deduplicate_segments(words.hashes, word_counts)[1] / divisor,
            reduce_segments(np.add, repeats_previous, word_counts) / divisor,
            words.shingle_sets(3)[1] / np.maximum(word_counts - 2, 1),
            [_repeated_line_share(text) for text in texts],
            np.bincount(bin_indices, minlength=len(texts) * n_kinds).reshape(
                -1, n_kinds
            )
            / sizes[:, None],
        ]
    )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train the classifier on the full text of the documents in ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

    Features are computed on the executors. The trees are fitted on at most ``max_examples`` documents, sampled
    by a hash of the ID. Null labels are ignored. If there are no labels, every text will score 0.5.
    """

    def extract_features(chunks: TextChunks) -> Iterator[dict]:
        for batch, texts in chunks:
            yield {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "values": to_list_array(compute_document_statistics(texts)),
            }

    sample_df = sample_labelled_documents(documents, labels, max_examples)
    examples = (
        map_texts(
            sample_df, extract_features, "doc_id long, label int, values array<double>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_boosted_trees(
        list_column_to_matrix(examples, "values", len(STATISTICS)),
        *columns_to_numpy(examples, "label"),
        params,
    )


def score_quality(
    documents: DataFrame, model: BoostedTrees, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the text is good, and ``predicted``, 1 where ``score >= threshold``.

    Each row is scored from its text alone. Null texts are treated as empty.
    """
    scored_df = with_text_columns(
        documents,
        lambda texts: [model.probabilities(compute_document_statistics(texts))],
        "score double",
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
