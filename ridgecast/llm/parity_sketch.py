"""Parity sketches of shingle sets, and exact set comparison within a tile.

A sketch is an array of cells. Each shingle's hash selects a cell and is XORed into it. Shingles shared by
two sets cancel out, so the Hamming distance between their sketches (the number of differing cells) is at
most the size of their symmetric difference. This holds for any cell width. The join uses a few 64-bit
cells, which rarely collide; the filter uses many 1-bit cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from ridgecast.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    ranges,
    reduce_segments,
)
from ridgecast.llm.text import TokenizedTexts, spaced_alphabet

CELL_OVERPROVISION_FACTOR = 1.5
FILTER_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match when the Jaccard similarity of their ``width``-word shingles is at least ``threshold``."""

    width: int
    threshold: Fraction

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )

    def sets(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return TokenizedTexts(texts, spaced_alphabet()).shingle_sets(self.width)

    def reach(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and any set it matches."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator

    def allowed(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the bound such that two sets match if and only if their symmetric difference is at most this."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size_sums * (denominator - numerator) // (denominator + numerator)

    def slack(self, size: Column, n_unshared: Column) -> Column:
        """Return a set's share of the ``allowed`` budget minus the shingles no candidate shares, as a scaled integer.

        Two sets can match only if the sum of their slacks is non-negative.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) - n_unshared * (denominator + numerator)

    def cells_in_band(self, bands: np.ndarray) -> np.ndarray:
        """Return each band's cell count, which exceeds the ``reach`` of any set that can match a set in that band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return np.ceil(
            CELL_OVERPROVISION_FACTOR
            * (self.reach((2 << bands) * denominator // numerator) + 1)
        ).astype(np.int64)

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return set indices and size bands, assigning each set to its own band and those of possible smaller matches.

        Band ``b`` covers sizes in ``[2**b, 2**(b + 1))``. Empty sets are assigned to no band.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        min_band, max_band = (
            np.frexp(size)[1].astype(np.int64) - 1
            for size in (-(-sizes * numerator // denominator), sizes)
        )
        n_bands = (max_band - min_band + 1) * (sizes > 0)
        return sizes_to_segment_ids(n_bands), ranges(min_band, n_bands)


class ParitySketches(NamedTuple):
    """One sketch per set and band. ``keys`` and ``loads`` are flat arrays over the cells of all sketches."""

    sets: np.ndarray
    n_cells: np.ndarray
    keys: np.ndarray
    loads: np.ndarray


def build_sketches(
    shingles: np.ndarray, sizes: np.ndarray, similarity: SimilarityConfig
) -> ParitySketches:
    """Sketch sorted shingle sets. A cell's key encodes its band, position and value; its load is its shingle count."""
    set_ids, bands = similarity.bands(sizes)
    n_cells = similarity.cells_in_band(bands)
    set_sizes = sizes[set_ids]
    hashes = shingles[ranges(sizes_to_offsets(sizes)[set_ids], set_sizes)]
    # The high bits select the cell, so each cell's shingles are contiguous in the sorted set.
    cell_idx = (hashes >> np.uint64(33)).view(np.int64) * np.repeat(
        n_cells, set_sizes
    ) >> 31
    loads = np.bincount(
        cell_idx + np.repeat(sizes_to_offsets(n_cells)[:-1], set_sizes),
        minlength=n_cells.sum(),
    )
    position_hashes = mix64(ranges(bands << 32, n_cells).view(np.uint64))
    return ParitySketches(
        set_ids,
        n_cells,
        (reduce_segments(np.bitwise_xor, hashes, loads) ^ position_hashes).view(
            np.int64
        ),
        loads,
    )


def select_prefix_cells(
    sketches: ParitySketches, max_distances: np.ndarray, commonness: np.ndarray
) -> np.ndarray:
    """Select each sketch's join keys by prefix filtering, returning the indices of its first ``max_distances + 1`` cells.

    Matching sets differ in no more cells than either set's maximum distance. So if all sketches sort their cells
    the same way, the first cell that two share is in both prefixes. Any ordering is exact; this one puts rare and
    heavily loaded cells first, so that boilerplate and empty cells produce few false candidates.
    """
    sort_keys = np.where(
        sketches.loads > 0,
        commonness << 6 | 63 - np.minimum(sketches.loads, 63),
        (1 << 13) - 1,
    )
    order = np.argsort(
        sizes_to_segment_ids(sketches.n_cells) << 13 | sort_keys, kind="stable"
    )
    return order[
        ranges(
            sizes_to_offsets(sketches.n_cells)[:-1], max_distances[sketches.sets] + 1
        )
    ]


def build_parity_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, as a row of 64-bit words in which each shingle flips one bit."""
    n_words = 1 + FILTER_BITS_PER_SHINGLE * len(shingles) // len(sizes) // 64
    bitmaps = np.zeros(len(sizes) * n_words, np.uint64)
    word_idx = (
        sizes_to_segment_ids(sizes) * n_words
        + (shingles >> np.uint64(6)).view(np.int64) % n_words
    )
    np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << (shingles & np.uint64(63)))
    return bitmaps.reshape(len(sizes), n_words)


def find_links_in_tile(
    texts: list[str],
    labels: np.ndarray,
    sides: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, int, float]]:
    """Yield the indices and Jaccard similarity of each matching pair of texts with different labels.

    If ``sides`` has two distinct values, only texts on opposite sides are compared. The caller may merge
    ``labels`` in place while iterating, which skips further comparisons within a merged component.
    """
    shingles, sizes = similarity.sets(texts)
    sets = np.split(shingles, sizes_to_offsets(sizes)[1:-1])
    bitmaps = build_parity_bitmaps(shingles, sizes)
    opposite_side = np.flatnonzero(sides != sides[0])
    for i in np.flatnonzero(sides == sides[0]):
        candidates = (
            opposite_side if len(opposite_side) else np.arange(i + 1, len(texts))
        )
        candidates = candidates[labels[candidates] != labels[i]]
        distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(axis=1)
        for j in candidates[
            distances <= similarity.allowed(sizes[i] + sizes[candidates])
        ]:
            if labels[i] != labels[j]:
                diff_size = len(np.setxor1d(sets[i], sets[j], assume_unique=True))
                size_sum = sizes[i] + sizes[j]
                if diff_size <= similarity.allowed(size_sum):
                    yield i, j, (size_sum - diff_size) / (size_sum + diff_size)
