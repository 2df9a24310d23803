"""Words over a reduced alphabet, and hashes of all that one edit makes of a word, for use inside tasks.

A word's hash is the sum of the hashes of its (place, letter) pairs. An edit changes one term and shifts the places
of those behind it, so running sums give each edited hash in constant time, however long the word is.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ridgecast.llm.arrays import sizes_to_offsets, mix64, sizes_to_segment_ids, ranges
from ridgecast.llm.text import to_code_points

# The place of an insertion, which takes no letter out of the word itself.
NO_POSITION = -1


class DeletionEdits(NamedTuple):
    """For each edit, the number of its ``word``, the ``place`` of the letter that goes, and the result's hash."""

    word: np.ndarray
    place: np.ndarray
    result: np.ndarray


class Letters:
    """The letters of some words end to end, each word followed by an end mark."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray):
        self._sizes = sizes
        self._bounds = sizes_to_offsets(sizes)
        self._word = sizes_to_segment_ids(sizes)
        self._place = ranges(0, sizes)
        self._is_letter = self._place < sizes[self._word] - 1
        self._codes = np.where(self._is_letter, codes.astype(np.int64), -1)
        sums = self._running_sums(0)
        self._heads = sums[:-1] - sums[self._bounds[self._word]]
        self.hashes = np.diff(sums[self._bounds])

    @classmethod
    def of(cls, words: Sequence[str]) -> "Letters":
        return cls(*to_code_points(words))

    def reduced(self, n_symbols: int) -> "Letters":
        """The same words with every letter hashed to a symbol from 0 to ``n_symbols - 1``."""
        return Letters(
            mix64(self._codes.view(np.uint64)) % np.uint64(n_symbols), self._sizes
        )

    def _terms(self, codes: np.ndarray | int, shift: int = 0) -> np.ndarray:
        return mix64(((self._place + shift << 22) + codes).view(np.uint64)).view(
            np.int64
        )

    def _running_sums(self, shift: int) -> np.ndarray:
        return sizes_to_offsets(self._terms(self._codes, shift))

    def _tails(self, shift: int, skipped: int) -> np.ndarray:
        """For each place, the hash of its word from ``skipped`` places further on, moved by ``shift``."""
        sums = self._running_sums(shift)
        return (
            sums[self._bounds[self._word + 1]]
            - sums[skipped : skipped + len(self._codes)]
        )

    def neighbourhood(self, n_symbols: int) -> Iterator[DeletionEdits]:
        """Every deletion, and every replacement by and insertion of a symbol. A symbol also replaces itself.

        An insertion beside an equal symbol is the same on either side of it, and is listed once.
        """
        letters = np.flatnonzero(self._is_letter)
        behind = self._tails(0, 1)
        pushed = self._tails(1, 0)
        word = self._word[letters]
        place = self._place[letters]
        yield DeletionEdits(word, place, (self._heads + self._tails(-1, 1))[letters])
        for symbol in range(n_symbols):
            started = self._heads + self._terms(symbol)
            gaps = np.flatnonzero(self._codes != symbol)
            yield DeletionEdits(word, place, (started + behind)[letters])
            yield DeletionEdits(
                self._word[gaps],
                np.full(len(gaps), NO_POSITION),
                (started + pushed)[gaps],
            )

    def without(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The hashes of some words less their letter at a place, which may be ``NOWHERE``."""
        shortened = (self._heads + self._tails(-1, 1))[self._bounds[word] + place]
        return np.where(place == NO_POSITION, self.hashes[word], shortened)
