"""A run-length grammar built by recompression (Jeż, 2015), with longest common extension queries (I, 2017).

Two steps alternate until one symbol remains. Block compression replaces each maximal run of a symbol with a
rule ``A -> a^k``. Pair compression partitions the alphabet into left and right symbols, and replaces each adjacent
left-right pair with a rule ``A -> a b``. Both steps are local, so equal substrings are parsed identically except for
one block or symbol per level at either end. A comparison can therefore skip them in a logarithmic number of steps.
"""

from typing import NamedTuple

import numpy as np

from ridgecast.llm.arrays import mix64


class Level(NamedTuple):
    """One parse tree level: a sequence, and the ``bounds`` of the phrases that form the next level's symbols."""

    symbols: np.ndarray
    bounds: np.ndarray
    has_blocks: bool

    def phrase_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def shared(self, cursors: np.ndarray, phrases: np.ndarray) -> np.ndarray:
        """Return the length of the common single-symbol run at each pair of cursors, limited to their phrases."""
        max_length = (
            (self.bounds[phrases + 1] - cursors).min(axis=0) if self.has_blocks else 1
        )
        return max_length * (self.symbols[cursors[0]] == self.symbols[cursors[1]])


def _compress_blocks(symbols: np.ndarray) -> Level:
    return Level(
        symbols, np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1], True]), True
    )


def _pairs(symbols: np.ndarray, height: int) -> Level:
    """Apply pair compression. Sides are assigned by hash, so a quarter of adjacent pairs are merged on average."""
    is_left = (
        mix64(symbols.view(np.uint64) + np.uint64(height << 40)).view(np.int64) < 0
    )
    return Level(
        symbols, np.flatnonzero(np.r_[True, is_left[1:] | ~is_left[:-1], True]), False
    )


def _encode_phrases(level: Level) -> np.ndarray:
    """Return the next level's sequence. Single-symbol phrases are unchanged; equal longer ones share a new symbol."""
    symbols = level.symbols[level.bounds[:-1]]
    sizes = np.diff(level.bounds)
    next_symbol = level.symbols.max() + 1
    rule_indices = np.flatnonzero(sizes > 1)
    second_operands = (
        sizes[rule_indices]
        if level.has_blocks
        else level.symbols[level.bounds[rule_indices] + 1]
    )
    symbols[rule_indices] = (
        next_symbol
        + np.unique(
            second_operands * next_symbol + symbols[rule_indices], return_inverse=True
        )[1]
    )
    return symbols


class Grammar(NamedTuple):
    """The parse tree of a sequence, stored level by level from the input up to the start symbol."""

    levels: list[Level]

    @classmethod
    def of(cls, symbols: np.ndarray) -> "Grammar":
        """Build a grammar from non-negative 64-bit integers. The first and last symbols must be unique sentinels."""
        levels, height = [], 0
        while len(symbols) > 1:
            level = _pairs(symbols, height) if height % 2 else _compress_blocks(symbols)
            height += 1
            if len(level.bounds) <= len(symbols):
                levels.append(level)
                symbols = _encode_phrases(level)
        return cls(levels)

    def mirrored(self) -> "Grammar":
        """Return the grammar of the reversed sequence."""
        return Grammar(
            [
                Level(symbols[::-1], len(symbols) - bounds[::-1], has_blocks)
                for symbols, bounds, has_blocks in self.levels
            ]
        )

    def extensions(
        self, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest common extension for each pair of distinct positions.

        Both cursors ascend the parse tree while their symbols match, advancing to the next phrase when inside one.
        From the level where they differ, they descend again, skipping the common prefix of their phrases.
        """
        cursors = np.stack([positions_a, positions_b])
        active = np.arange(len(positions_a))
        ascent_stack = []
        for level in self.levels:
            if not len(active):
                break
            positions = cursors[:, active]
            phrases = level.phrase_of(positions)
            match_lengths = level.shared(positions, phrases)
            positions += match_lengths * (level.bounds[phrases] != positions).any(
                axis=0
            )
            phrases += level.bounds[phrases + 1] == positions
            can_ascend = (match_lengths > 0) & (level.bounds[phrases] == positions).all(
                axis=0
            )
            cursors[:, active] = np.where(can_ascend, phrases, positions)
            active = active[can_ascend]
            ascent_stack.append((level, active))
        for level, ascended in reversed(ascent_stack):
            phrases = cursors[:, ascended]
            positions = level.bounds[phrases]
            cursors[:, ascended] = positions + level.shared(positions, phrases)
        return cursors[0] - positions_a
