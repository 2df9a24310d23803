"""Whitespace tokenisation into Arrow strings, for operators that match exact words or rewrite texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridgecast.llm.arrays import sizes_to_offsets, reduce_segments
from ridgecast.llm.frames import to_list_array


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open range [start, end)."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


class WordList:
    """Texts split on ASCII whitespace into unnormalised ``words``, with per-text ``counts`` and offsets (``bounds``)."""

    def __init__(self, texts: Sequence[str]):
        tokens = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        is_word = np.asarray(pc.binary_length(tokens.values)) > 0
        self.words = tokens.values.filter(is_word)
        self.counts = reduce_segments(
            np.add, is_word, np.asarray(tokens.value_lengths())
        )
        self.bounds = sizes_to_offsets(self.counts)

    def numbered(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based ids. Two words share an id only if they are equal."""
        return np.asarray(self.words.dictionary_encode().indices, np.int64)

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``keep_mask``, separated by single spaces."""
        return pc.binary_join(
            to_list_array(
                self.words.filter(keep_mask),
                reduce_segments(np.add, keep_mask, self.counts),
            ),
            " ",
        )
