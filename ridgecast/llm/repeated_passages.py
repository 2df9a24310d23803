"""Deduplicate passages across a corpus, keeping the first occurrence, using anchors sampled on a difference cover.

1. Anchors are windows of ``min_words - period + 1`` words, hashed only at the positions of a difference cover. Any
   two copies of a ``min_words``-word passage have an anchor at the same offset, wherever they start.
2. Unique anchors are dropped. The rest are extended to ``min_words`` words, using every split of the extra words
   between left and right. Two occurrences are part of a long match if and only if they share an extension.
3. The earliest of each set of equal extensions is kept and the others are removed. Overlaps are merged into spans.

Occurrences are never paired or collected. Both comparisons use map-side partial aggregation, and each yields at most
one occurrence per key: the unique anchor or the earliest extension. So even a passage found in a third of all
documents causes no task skew. Results are joined back to the texts as bitmaps, with one bit per anchor or extension.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridgecast.functions import aliased_columns
from ridgecast.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    ranges,
    reduce_segments,
)
from ridgecast.llm.difference_cover import DifferenceCover
from ridgecast.llm.frames import (
    TextChunks,
    deduplicate_by_id,
    to_list_array,
    map_texts,
    columns_to_numpy,
    stored,
)
from ridgecast.llm.text import SEPARATOR, TokenizedTexts
from ridgecast.llm.word_lists import WordList, range_coverage_mask
from ridgecast.operators.skew import Lookup

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept string"


@cache
def _build_cased_alphabet() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[ord("\t") : ord("\r") + 1] = SEPARATOR
    return table


def _window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    weights = mix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    return mix64(
        sum(
            word_hashes[offset:].take(starts) * weight
            for offset, weight in enumerate(weights)
        )
    ).view(np.int64)


def _positions_to_bitmaps(places: DataFrame, name: str) -> DataFrame:
    """Encode each document's ``place`` values as a sparse bitmap of 64-bit blocks, ready to join on ``doc_id``."""
    blocks = places.groupBy("doc_id", *aliased_columns(block="shiftright(place, 6)"))
    blocks = Lookup.of(
        stored(blocks.agg(*aliased_columns(bits="bit_or(shiftleft(1L, place & 63))")))
    )
    return blocks._replace(
        rows=blocks.rows.groupBy("doc_id").agg(
            *aliased_columns(**{name: "collect_list((block, bits))"})
        )
    ).side


def _bitmaps_to_positions(bitmaps: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
    """Decode ``_positions_to_bitmaps`` output into flat indices across documents with ``sizes`` positions each."""
    blocks, bits = (
        np.asarray(field, np.int64) for field in bitmaps.flatten().flatten()
    )
    block_offsets = (
        np.repeat(
            sizes_to_offsets(sizes)[:-1], pc.list_value_length(bitmaps).fill_null(0)
        )
        + 64 * blocks
    )
    set_bits = np.flatnonzero(
        np.unpackbits(bits.astype("<i8").view(np.uint8), bitorder="little")
    )
    return block_offsets[set_bits >> 6] + (set_bits & 63)


def _find_removed_spans(is_removed: np.ndarray, words: WordList) -> pa.ListArray:
    """Return the maximal spans of removed words in each text."""
    padded_mask = np.insert(is_removed, words.bounds, False)
    text_offsets = words.bounds + np.arange(len(words.bounds))
    edges = np.flatnonzero(np.diff(padded_mask))
    text_indices = np.searchsorted(text_offsets, edges[::2], side="right") - 1
    spans = pa.StructArray.from_arrays(
        [
            edges[::2] - text_offsets[text_indices],
            edges[1::2] - text_offsets[text_indices],
        ],
        ["start", "end"],
    )
    return to_list_array(spans, np.bincount(text_indices, minlength=len(words.counts)))


@dataclass(frozen=True)
class _DeduplicationPasses:
    """The three passes over the texts. Word indices run consecutively across all texts in a chunk."""

    min_words: int
    cover: DifferenceCover

    @property
    def anchor_words(self) -> int:
        return self.min_words - self.cover.period + 1

    def _anchor_starts(self, word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        anchor_counts = self.cover.count_below(word_counts - self.anchor_words + 1)
        return (
            np.repeat(sizes_to_offsets(word_counts)[:-1], anchor_counts)
            + self.cover.places(ranges(0, anchor_counts)),
            anchor_counts,
        )

    def _starts_extension(
        self, rows: pa.RecordBatch, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the words at which an extension of a non-unique anchor starts."""
        (anchors, anchor_counts), text_offsets = self._anchor_starts(
            word_counts
        ), sizes_to_offsets(word_counts)
        unique_anchor_indices = _bitmaps_to_positions(rows["alone"], anchor_counts)
        anchors = np.delete(anchors, unique_anchor_indices)
        text_indices = np.delete(
            sizes_to_segment_ids(anchor_counts), unique_anchor_indices
        )
        min_starts = np.maximum(
            anchors - self.cover.period + 1, text_offsets[text_indices]
        )
        max_starts = np.minimum(
            anchors, text_offsets[text_indices + 1] - self.min_words
        )
        return range_coverage_mask(
            min_starts, np.maximum(min_starts, max_starts + 1), text_offsets[-1]
        )

    def anchors(self, chunks: TextChunks) -> Iterator[dict]:
        for rows, texts in chunks:
            words, (doc_ids,) = TokenizedTexts(
                texts, _build_cased_alphabet()
            ), columns_to_numpy(rows, "doc_id")
            starts, anchor_counts = self._anchor_starts(words.counts)
            hashes = _window_hashes(words.hashes, starts, self.anchor_words)
            yield {
                "anchor": hashes,
                "doc_id": np.repeat(doc_ids, anchor_counts),
                "place": ranges(0, anchor_counts),
            }

    def extensions(self, chunks: TextChunks) -> Iterator[dict]:
        """Yield the first occurrence of each extension per text, so ``doc_id`` alone determines the earliest."""
        for rows, texts in chunks:
            words, (doc_ids,) = TokenizedTexts(
                texts, _build_cased_alphabet()
            ), columns_to_numpy(rows, "doc_id")
            starts = np.flatnonzero(self._starts_extension(rows, words.counts))
            high_hashes = _window_hashes(words.hashes, starts, self.min_words)
            text_indices = sizes_to_segment_ids(words.counts)[starts]
            first_indices = np.sort(
                np.unique(high_hashes + text_indices, return_index=True)[1]
            )
            starts = starts[first_indices]
            text_indices = text_indices[first_indices]
            yield {
                "high": high_hashes[first_indices],
                "low": _window_hashes(mix64(words.hashes), starts, self.min_words),
                "doc_id": doc_ids[text_indices],
                "place": starts - sizes_to_offsets(words.counts)[text_indices],
            }

    def cuts(self, chunks: TextChunks) -> Iterator[dict]:
        for rows, texts in chunks:
            words = WordList(texts)
            is_duplicate_start = self._starts_extension(rows, words.counts)
            is_duplicate_start[
                _bitmaps_to_positions(rows["earliest"], words.counts)
            ] = False
            duplicate_starts = np.flatnonzero(is_duplicate_start)
            is_removed = range_coverage_mask(
                duplicate_starts,
                duplicate_starts + self.min_words,
                len(is_duplicate_start),
            )
            yield {
                "doc_id": rows["doc_id"],
                "n_words": words.counts,
                "n_removed": reduce_segments(np.add, is_removed, words.counts),
                "spans": _find_removed_spans(is_removed, words),
                "kept": words.joined(~is_removed),
            }


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 20, period: int = 13
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier in the input.

    Occurrences are ordered by ``doc_id``, which must be an integer, then by start position. Texts are split on ASCII
    whitespace without normalisation, and windows are compared by 128-bit hash. ``period`` does not affect the
    result: a larger value gives fewer but shorter anchors, which are more likely to match by chance.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word indices from ``start`` to an
    exclusive ``end``, and the ``kept`` words joined by single spaces. A null or empty text has no words and gives an
    empty string. Rows with a null ID are dropped, the rest are deduplicated by ID, and other columns are not read.
    """
    if not 1 <= period <= min_words:
        raise ValueError(
            "The period must be at least 1, and no longer than the shortest passage."
        )
    passes = _DeduplicationPasses(min_words, DifferenceCover(period))
    texts_df = deduplicate_by_id(
        documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    )

    grouped_anchors = map_texts(
        texts_df, passes.anchors, "anchor long, doc_id long, place int"
    ).groupBy("anchor")
    unique_anchors_df = grouped_anchors.agg(
        *aliased_columns(uses="count(*)", doc_id="min(doc_id)", place="min(place)")
    ).filter("uses = 1")
    texts_df = texts_df.join(
        _positions_to_bitmaps(unique_anchors_df, "alone"), "doc_id", "left"
    )

    extensions_df = map_texts(
        texts_df, passes.extensions, "high long, low long, doc_id long, place int"
    )
    earliest_df = extensions_df.groupBy("high", "low").agg(
        *aliased_columns(doc_id="min(doc_id)", place="min_by(place, doc_id)")
    )
    return map_texts(
        texts_df.join(_positions_to_bitmaps(earliest_df, "earliest"), "doc_id", "left"),
        passes.cuts,
        _RESULT_SCHEMA,
    )
