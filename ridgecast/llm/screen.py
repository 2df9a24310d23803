"""A fixed-size Bloom filter that lets tasks drop most non-matching hashes before a join."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from ridgecast.functions import aliased_columns
from ridgecast.llm.frames import columns_to_numpy

# The filter is always 2**20 64-bit words (8 MB). Adding more hashes only raises the false positive rate.
SCREEN_WORDS = 1 << 20


@dataclass(frozen=True)
class Screen:
    """A Bloom filter of ``size`` words, stored as the indices (``places``) and values (``bits``) of the non-zero ones."""

    size: int
    places: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame) -> "Screen":
        """Build a Bloom filter from the ``hash`` column of a DataFrame."""
        mask_expr = "shiftleft(1L, int(shiftright(hash, 20) & 63)) | shiftleft(1L, int(shiftright(hash, 26) & 63))"
        words_df = hashes_df.groupBy(
            *aliased_columns(word=f"int(hash & {SCREEN_WORDS - 1})")
        ).agg(*aliased_columns(bits=f"bit_or({mask_expr})"))
        return cls(SCREEN_WORDS, *columns_to_numpy(words_df.toArrow(), "word", "bits"))

    @cached_property
    def _words(self) -> np.ndarray:
        words = np.zeros(self.size, np.int64)
        words[self.places] = self.bits
        return words

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that may be in the filter."""
        words = self._words.take(hashes & self.size - 1)
        return np.flatnonzero(
            words >> (hashes >> 20 & 63) & words >> (hashes >> 26 & 63) & 1
        )
