"""Find periodic runs (tandem repeats) of words in a text and collapse each to a single period.

In a run of period q and length l, l - q consecutive words equal the word q positions later. It is therefore enough
to test each period on a grid of positions with that stride. The minimum run length grows with q, so the grid sizes
form a harmonic sum of O(n log n) candidates. A grammar of the text (``recompression``) gives each candidate's exact
longest common extension in both directions. Words are compared as strings, every period is tested, and no shuffle
is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgecast.llm.arrays import sizes_to_offsets, ranges
from ridgecast.llm.frames import to_list_array, with_text_columns
from ridgecast.llm.recompression import Grammar
from ridgecast.llm.word_lists import WordList, range_coverage_mask

RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"
_CHUNK_BYTES = 1 << 20
_CANDIDATES_AT_ONCE = 1 << 19


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs found at several positions or under multiples of their period, and sort by start and period."""
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort((runs[2], runs[0]))]


@dataclass(frozen=True)
class RunFinder:
    """Finds runs with at least ``min_repeats`` full periods and ``min_words`` words."""

    min_repeats: int
    min_words: int

    def _least_length(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * periods)

    def _candidates(
        self, text_starts: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate positions and periods from each text's grids, in batches of bounded size."""
        n_periods = word_counts // self.min_repeats
        periods = ranges(1, n_periods)
        strides = self._least_length(periods) - periods
        grid_sizes = (np.repeat(word_counts, n_periods) - periods) // strides
        origins = np.repeat(text_starts, n_periods) - 1
        split_points = (
            np.flatnonzero(
                np.diff(sizes_to_offsets(grid_sizes)[:-1] // _CANDIDATES_AT_ONCE)
            )
            + 1
        )
        for grid_batch in np.split(np.arange(len(periods)), split_points):
            grid_idx = np.repeat(grid_batch, grid_sizes[grid_batch])
            yield origins[grid_idx] + ranges(1, grid_sizes[grid_batch]) * strides[
                grid_idx
            ], periods[grid_idx]

    def _runs(
        self, symbols: np.ndarray, text_starts: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the starts, lengths and periods of the runs in the concatenated texts."""
        forward, run_batches = Grammar.of(symbols), []
        backward = forward.mirrored()
        for positions, periods in self._candidates(text_starts, word_counts):
            is_match = symbols[positions] == symbols[positions + periods]
            positions = positions[is_match]
            periods = periods[is_match]
            left_extensions = backward.extensions(
                len(symbols) - positions, len(symbols) - positions - periods
            )
            lengths = (
                left_extensions
                + periods
                + forward.extensions(positions, positions + periods)
            )
            runs = np.stack([positions - left_extensions, lengths, periods])
            run_batches.append(
                _deduplicate_runs(runs[:, lengths >= self._least_length(periods)])
            )
        return _deduplicate_runs(np.concatenate(run_batches, axis=1))

    def __call__(self, texts: list[str]) -> list:
        """Compute the columns of ``find_periodic_runs``. The texts share one grammar, separated by unique sentinels."""
        words = WordList(texts)
        sentinels = np.arange(len(texts) + 1)
        symbols = np.insert(words.numbered() + len(sentinels), words.bounds, sentinels)
        text_starts = words.bounds + sentinels + 1
        run_starts, lengths, periods = self._runs(
            symbols, text_starts[:-1], words.counts
        )
        text_idx = np.searchsorted(text_starts, run_starts, side="right") - 1
        runs = pa.StructArray.from_arrays(
            [run_starts - text_starts[text_idx], lengths, periods],
            ["start", "length", "period"],
        )
        word_offsets = run_starts - text_idx - 1
        is_dropped = range_coverage_mask(
            word_offsets + periods, word_offsets + lengths, len(words.words)
        )
        return [
            words.counts,
            to_list_array(runs, np.bincount(text_idx, minlength=len(texts))),
            words.joined(~is_dropped),
        ]


def find_periodic_runs(
    documents: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Find periodic runs in each row's full ``text``, split on ASCII whitespace without normalization, and add:

    * ``n_words``;
    * ``runs``: the ``start`` (zero-based word index), ``length`` and smallest ``period`` of every maximal run with at
      least ``min_repeats`` periods and ``min_words`` words, ordered by start and then period. Runs may overlap or
      be nested;
    * ``collapsed``: the words joined by single spaces, omitting everything after the first period of each run.

    Null or empty text has no words, no runs and an empty ``collapsed``. All rows are kept, including duplicates and
    rows without an id. Other columns pass through, unless they share a name with one of these three.
    """
    if min_repeats < 2:
        raise ValueError("A run needs at least two periods.")
    schema = f"n_words long, runs {RUNS_SCHEMA}, collapsed string"
    return with_text_columns(
        documents, RunFinder(min_repeats, min_words), schema, _CHUNK_BYTES
    )
