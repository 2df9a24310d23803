"""Detect benchmark items in documents with a size-partitioned MinHash containment search.

Jaccard-based MinHash cannot detect a 15-word item in a 20,000-word text, so containment is tested from
the item's side: its sketch is its k smallest shingle hashes, and each document is searched for those.
Items are partitioned by size, and each partition's k exceeds the number of shingles that its largest
item may be missing. A contained item therefore always matches on its sketch, so there are no false negatives.
Candidates are then verified against their full shingle sets.
"""

import re
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgecast.llm.arrays import sizes_to_offsets
from ridgecast.llm.frames import (
    TextChunks,
    deduplicate_by_id,
    to_list_array,
    map_texts,
    filter_by_ids,
    columns_to_numpy,
    with_text_columns,
)
from ridgecast.llm.screen import Screen
from ridgecast.llm.text import TokenizedTexts, folded_alphabet
from ridgecast.operators.skew import broadcast_if_small
from ridgecast.session import checkpoint

# Sketch hashes beyond the required minimum, so that a single common phrase does not produce a candidate.
EXTRA_SKETCH_HASHES = 3
# Scripts that are written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
)


def _words(texts: list[str]) -> TokenizedTexts:
    return TokenizedTexts(
        [
            text if text.isascii() else _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text)
            for text in texts
        ],
        folded_alphabet(),
    )


def _sketch_benchmark_items(
    benchmark: DataFrame, width: int, threshold: Fraction, min_words: int
) -> DataFrame:
    """Compute each distinct item's ``shingles``, required match count (``needs``) and MinHash ``sketch``."""

    def compute_shingles(texts: list[str]) -> list:
        tokens = _words(texts)
        shingles, sizes = tokens.shingle_sets(width)
        return [tokens.counts, to_list_array(shingles.view(np.int64), sizes)]

    def min_matches_sql(size_expr: str) -> str:
        return f"({size_expr} * {threshold.numerator}L + {threshold.denominator - 1}) DIV {threshold.denominator}"

    distinct_items = benchmark.select("item_id", "text").distinct()
    items = with_text_columns(
        distinct_items, compute_shingles, "n_words long, shingles array<long>"
    )
    return items.filter(F.col("n_words") >= max(1, min_words)).selectExpr(
        "item_id",
        "xxhash64(item_id, text) AS item",
        f"int(least(n_words, {width})) AS width",
        "shingles",
        f"{min_matches_sql('size(shingles)')} AS needs",
        "shiftleft(1L, int(ceil(log2(size(shingles))))) AS partition_size",
        f"slice(shingles, 1, int(partition_size - {min_matches_sql('partition_size')}) + {1 + EXTRA_SKETCH_HASHES}) AS sketch",
    )


def _find_shingle_occurrences(
    documents: DataFrame, hashes: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return distinct (``doc_id``, ``hash``) pairs for shingles in ``hashes``, plus a few Bloom filter false positives."""
    bloom_filter = Screen.of(hashes)

    def search_partition(text_chunks: TextChunks) -> Iterator[dict]:
        for batch, texts in text_chunks:
            tokens, (doc_ids,) = _words(texts), columns_to_numpy(batch, "doc_id")
            for width in widths:
                shingles, sizes = tokens.shingles(width)
                shingles = shingles.view(np.int64)
                hit_indices = bloom_filter.passes(shingles)
                doc_indices = (
                    np.searchsorted(sizes_to_offsets(sizes), hit_indices, side="right")
                    - 1
                )
                matches = np.stack([doc_ids[doc_indices], shingles[hit_indices]])[
                    :, tokens.counts[doc_indices] >= width
                ]
                yield dict(zip(("doc_id", "hash"), np.unique(matches, axis=1)))

    return map_texts(documents, search_partition, "doc_id long, hash long")


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    min_words: int = 1,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each benchmark item found in a document.

    Containment is the fraction of the item's distinct ``width``-word shingles that occur anywhere in the
    document, and must be at least ``threshold``. Words are lowercased runs of letters and digits, so matching
    ignores punctuation; in scripts without spaces each character is a word. An item shorter than ``width`` must
    match in full. Every item with at least one word is searched for; raise ``min_words`` to skip short answers
    such as "yes". Duplicate benchmark rows count once, and a null ``item_id`` is reported as null. Documents
    without text match nothing, rows with a null id are dropped, and documents are deduplicated by id.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    documents = deduplicate_by_id(
        documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    )
    items = checkpoint(
        _sketch_benchmark_items(
            benchmark, width, Fraction(threshold).limit_denominator(10_000), min_words
        )
    )
    widths = items.agg(F.collect_set("width")).first()[0]

    sketch_index = items.selectExpr(
        "item",
        "size(sketch) - (size(shingles) - needs) AS needs",
        "explode(sketch) AS hash",
    )
    sketch_hits = _find_shingle_occurrences(documents, sketch_index, widths).join(
        broadcast_if_small(sketch_index), "hash"
    )
    sketch_matches = (
        sketch_hits.groupBy("doc_id", "item", "needs").count().filter("count >= needs")
    )
    candidates = checkpoint(sketch_matches.select("doc_id", "item"))

    candidate_docs = filter_by_ids(documents, candidates, "left_semi")
    item_shingles = items.join(candidates, "item", "left_semi").selectExpr(
        "item",
        "item_id",
        "needs",
        "size(shingles) AS n_shingles",
        "explode(shingles) AS hash",
    )
    item_shingles = broadcast_if_small(item_shingles)
    shared_shingles = candidates.join(item_shingles, "item").join(
        _find_shingle_occurrences(candidate_docs, item_shingles, widths),
        ["doc_id", "hash"],
    )
    verified = (
        shared_shingles.groupBy("doc_id", "item", "item_id", "needs", "n_shingles")
        .count()
        .filter("count >= needs")
    )
    return verified.selectExpr("doc_id", "item_id", "count / n_shingles AS containment")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    min_words: int = 1,
) -> DataFrame:
    """Drop the documents in which ``find_benchmark_items`` finds a match, preserving all columns."""
    contaminated = find_benchmark_items(
        documents := deduplicate_by_id(documents),
        benchmark,
        width,
        threshold,
        min_words,
    )
    return filter_by_ids(documents, contaminated, "left_anti")
