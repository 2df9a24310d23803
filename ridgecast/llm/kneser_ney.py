"""An interpolated Kneser-Ney character language model, stored in sorted arrays of hashes."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from ridgecast.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    lookup_sorted,
    mix64,
    ranges,
    reduce_segments,
)
from ridgecast.llm.text import SEPARATOR, to_code_points, folded_alphabet

# Assumed alphabet size for the uniform base distribution, which gives unseen characters their probability.
OPEN_ALPHABET_SIZE = 1 << 16
# N-grams are hashed in batches of this size so that each batch fits in the CPU cache.
_NGRAM_CACHE_SIZE = 1 << 15


class CharNgrams(NamedTuple):
    """The character n-grams of a batch of texts. ``distinct`` has one row of code points per unique n-gram.

    ``uses`` is the index into ``distinct`` for each character of each text, and ``sizes`` the character count per text.
    """

    distinct: np.ndarray
    uses: np.ndarray
    sizes: np.ndarray

    def lettered_sizes(self) -> np.ndarray:
        """Return ``sizes``, with 0 for texts that contain no letters."""
        is_letter = np.strings.isalpha(self.distinct[:, -1].astype("<u4").view("<U1"))
        return self.sizes * reduce_segments(
            np.logical_or, is_letter.take(self.uses), self.sizes
        )


def ngrams_to_code_points(ngram_strings: list[str], order: int) -> np.ndarray:
    """Convert n-gram strings to a matrix with one row of code points per n-gram."""
    return np.array(ngram_strings, f"<U{order}").view("<u4").reshape(-1, order)


def extract_char_ngrams(texts: list[str], order: int) -> CharNgrams:
    """Extract lowercased character n-grams. Delimiter runs collapse to one separator, which also ends the last word."""
    code_points, sizes = to_code_points(texts)
    code_points = folded_alphabet("LM").take(code_points)
    keep_mask = code_points != SEPARATOR
    keep_mask[1:] |= keep_mask[:-1]
    sizes = reduce_segments(np.add, keep_mask, sizes)
    offsets = sizes_to_offsets(sizes + order - 1)
    positions = ranges(offsets[:-1], sizes).astype(np.uint32)
    padded = np.full(offsets[-1] + order, SEPARATOR, np.uint32)
    padded[order - 1 :][positions] = code_points[keep_mask]
    hashes = np.zeros(len(positions), np.uint64)
    for start in range(0, len(positions), _NGRAM_CACHE_SIZE):
        batch_hashes = hashes[start : start + _NGRAM_CACHE_SIZE]
        batch_positions = positions[start : start + _NGRAM_CACHE_SIZE]
        for shift in range(order):
            batch_hashes += padded[shift:].take(batch_positions)
            batch_hashes *= GOLDEN_GAMMA
    ngram_indices, unique_hashes = pd.factorize(hashes, size_hint=_NGRAM_CACHE_SIZE)
    example_positions = np.empty(len(unique_hashes), np.uint32)
    example_positions[ngram_indices] = positions
    return CharNgrams(
        padded[example_positions[:, None] + np.arange(order)], ngram_indices, sizes
    )


def _suffix_hashes(ngrams: np.ndarray) -> list[np.ndarray]:
    """Hash every suffix of each row, from length 0 up to the full row."""
    hashes = [np.zeros(len(ngrams), np.uint64)]
    for column in ngrams.T[::-1]:
        hashes.append(mix64(hashes[-1] ^ column.astype(np.uint64)))
    return hashes


def ngram_keys_by_order(ngrams: np.ndarray) -> np.ndarray:
    """Return a row of n-gram keys and a row of context keys per order, lowest first. The two key sets are disjoint."""
    context_keys = ~np.stack(_suffix_hashes(ngrams[:, :-1]))
    return np.stack([np.stack(_suffix_hashes(ngrams)[1:]), context_keys], axis=1).view(
        np.int64
    )


class _Level(NamedTuple):
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    left_over: np.ndarray


class KneserNeyModel:
    """A model estimated from distinct n-grams, as rows of code points, and their counts (Chen and Goodman, 1998).

    The highest order uses raw counts. Lower orders use continuation counts: the number of distinct characters
    preceding each n-gram. Each order has its own discount, estimated from how many of its counts are 1 and 2.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0].astype(float)
        ngram_hashes = _suffix_hashes(ngrams)
        context_hashes = _suffix_hashes(ngrams[:, :-1])
        row_indices = np.arange(len(ngrams))
        self._levels = []
        for order in range(ngrams.shape[1], 0, -1):
            ngram_keys, first_indices, ngram_ids = np.unique(
                ngram_hashes[order][row_indices], return_index=True, return_inverse=True
            )
            counts = np.bincount(ngram_ids, counts)
            row_indices = row_indices[first_indices]
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            context_keys, context_ids = np.unique(
                context_hashes[order - 1][row_indices], return_inverse=True
            )
            context_totals = np.bincount(context_ids, counts)
            discounted_probs = (counts - discount) / context_totals[context_ids]
            backoff_weights = discount * np.bincount(context_ids) / context_totals
            self._levels.insert(
                0, _Level(ngram_keys, discounted_probs, context_keys, backoff_weights)
            )
            counts = np.ones(len(row_indices))
        self.alphabet_size = len(self._levels[0].grams)

    def surprisal(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), 1 / OPEN_ALPHABET_SIZE)
        for level, ngram_hashes, context_hashes in zip(
            self._levels, _suffix_hashes(ngrams)[1:], _suffix_hashes(ngrams[:, :-1])
        ):
            probs *= lookup_sorted(level.contexts, level.left_over, context_hashes, 1.0)
            probs += lookup_sorted(level.grams, level.shares, ngram_hashes, 0.0)
        return -np.log2(probs)
