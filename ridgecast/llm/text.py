"""Convert texts to arrays of code points, word hashes and shingle hashes inside Spark tasks.

Words and shingles are identified by 64-bit hashes. The probability of a collision among a million distinct
values is 3 in 100 million; operators described as "exact" are exact up to such collisions.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridgecast.llm.arrays import sizes_to_offsets, deduplicate_segments, mix64, ranges

SEPARATOR = ord(" ")
CHUNK_BYTES = 1 << 18


@cache
def spaced_alphabet() -> np.ndarray:
    """Build a translation table that only lowercases A-Z and maps ASCII whitespace to ``SEPARATOR``."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    table[ord("\t") : ord("\r") + 1] = SEPARATOR
    return table


@cache
def folded_alphabet(categories: str = "LMN") -> np.ndarray:
    """Build a translation table that lowercases the given Unicode categories and maps the rest to ``SEPARATOR``.

    The default categories are letters, marks and numbers.
    """
    table = np.full(sys.maxunicode + 1, SEPARATOR, np.uint32)
    word_codes = [
        code
        for code in range(len(table))
        if unicodedata.category(chr(code))[0] in categories
    ]
    table[word_codes] = [ord(chr(code).lower()[0]) for code in word_codes]
    return table


def decode_texts(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode an Arrow column to Python strings, treating nulls as empty strings.

    Spark does not validate encodings, so invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return [
        raw.decode(errors="replace")
        for raw in column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def chunks(
    column: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield the row slice and decoded texts of each chunk of about ``size`` bytes. Texts are never split."""
    if not len(column):
        return
    offsets = sizes_to_offsets(pc.binary_length(column).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    split_points = (np.flatnonzero(np.diff(offsets // size)) + 1).tolist()
    for start, stop in zip([0, *split_points], [*split_points, len(column)]):
        yield slice(start, stop), decode_texts(column[start:stop])


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the length of each text, both including a trailing separator per text."""
    codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return codes, np.fromiter(map(len, texts), np.int64, len(texts)) + 1


class TokenizedTexts:
    """Texts split into words on ``SEPARATOR``, after translating each code point through ``alphabet``.

    ``counts`` holds the number of words per text; ``hashes`` and ``lengths`` have one entry per word.
    """

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray):
        codes, sizes = to_code_points(texts)
        codes = alphabet.take(codes)
        word_bounds = np.flatnonzero(np.diff(codes != SEPARATOR, prepend=False))
        self._begins = word_bounds[::2]
        ends = word_bounds[1::2]
        self._text_bounds = sizes_to_offsets(sizes)
        self.lengths = ends - self._begins
        self.counts = np.diff(np.searchsorted(self._begins, self._text_bounds))

        # Hash each word by summing the hashes of its (position, character) pairs.
        positions = ranges(0, np.diff(self._begins, prepend=0, append=len(codes))).view(
            np.uint64
        )
        self._running = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mix64(positions << np.uint64(21) | codes), out=self._running[1:])
        self.hashes = mix64(self._running[ends] - self._running[self._begins])

    def offsets(self) -> np.ndarray:
        """Return the start offset of each word within its text, in code points."""
        return self._begins - np.repeat(self._text_bounds[:-1], self.counts)

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each word. Words of at most ``length`` characters get 0."""
        ends = self._begins + length * (self.lengths > length)
        return self._running[ends] - self._running[self._begins]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash for every ``width`` consecutive words, and the shingle count per text.

        A non-empty text with fewer words has a single shingle, with the same hash as at a smaller width.
        """
        padded_bounds = sizes_to_offsets(self.counts + width - 1)
        padded = np.zeros(padded_bounds[-1] + width, np.uint64)
        padded[ranges(padded_bounds[:-1], self.counts)] = self.hashes
        weights = mix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
        sums = sum(
            padded[offset : offset + padded_bounds[-1]] * weight
            for offset, weight in enumerate(weights)
        )
        sizes = np.maximum(self.counts - width + 1, self.counts > 0)
        return mix64(sums[ranges(padded_bounds[:-1], sizes)]), sizes

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and their count per text."""
        return deduplicate_segments(*self.shingles(width))
