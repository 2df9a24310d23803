"""Difference covers: small sets of residues whose pairwise differences cover every value modulo a period."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class DifferenceCover:
    """A periodic sample of positions. For any i and j, some offset k < ``period`` has both i + k and j + k sampled."""

    period: int

    @cached_property
    def residues(self) -> np.ndarray:
        """Select residues greedily by the number of new differences covered: 4 for period 13, and 3 for period 7."""
        selected, uncovered = [0], set(range(1, self.period))

        def get_new_differences(residue: int) -> set[int]:
            return uncovered & {
                sign * (residue - other) % self.period
                for other in selected
                for sign in (1, -1)
            }

        while uncovered:
            best = max(
                range(self.period),
                key=lambda residue: len(get_new_differences(residue)),
            )
            uncovered -= get_new_differences(best)
            selected.append(best)
        return np.sort(selected)

    def count_below(self, limits: np.ndarray) -> np.ndarray:
        """Count the sampled positions below each limit."""
        full_periods, remainders = np.divmod(np.maximum(limits, 0), self.period)
        return full_periods * len(self.residues) + np.searchsorted(
            self.residues, remainders
        )

    def places(self, sample_indices: np.ndarray) -> np.ndarray:
        """Map sample indices to their positions. Both are zero-based."""
        full_periods, remainders = np.divmod(sample_indices, len(self.residues))
        return full_periods * self.period + self.residues[remainders]
