"""Split large partitions across write tasks by cell range, without sampling the output rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ridgecast.functions import derive, aliased_columns
from ridgecast.session import get_task_count

# With 21 time steps, this gives a little over one million rows per file.
CELLS_PER_FILE = 1 << 16
_MAX_FILES = 1024


def _cell_sort_key(cell_col: str) -> str:
    """Return SQL that masks out a cell id's resolution bits, giving a consistent order across resolutions."""
    return f"({cell_col} & {(1 << 52) - 1}L)"


@dataclass(frozen=True)
class CellRanges:
    """A job's approximate cell count (``cells``) and evenly spaced ``quantiles`` of the cell sort key."""

    cells: int
    quantiles: list[int] | None

    @staticmethod
    def figures(rows: DataFrame) -> dict[str, str]:
        """Return the SQL aggregate expressions that compute ``cells`` and ``quantiles``."""
        num_quantiles = min(get_task_count(rows), _MAX_FILES)
        probabilities = ", ".join(f"{i / num_quantiles}D" for i in range(num_quantiles))
        quantiles_expr = (
            f"percentile_approx({_cell_sort_key('h3_index')}, array({probabilities}))"
        )
        return {"cells": "approx_count_distinct(h3_index)", "quantiles": quantiles_expr}

    @classmethod
    def of(cls, rows: DataFrame) -> "CellRanges":
        """Compute the cell ranges of ``rows``, reading only the ``h3_index`` column."""
        return cls(
            *rows.select("h3_index")
            .distinct()
            .agg(*aliased_columns(**cls.figures(rows)))
            .first()
        )

    def coarser(self, levels: int) -> "CellRanges":
        """Estimate the ranges of the ancestor cells that are ``levels`` resolutions coarser."""
        return CellRanges(self.cells // 7**levels, self.quantiles)

    def with_task(
        self, rows: DataFrame, cell_col: str, *partition_cols: str
    ) -> DataFrame:
        """Add a ``task`` id based on the range that contains ``cell_col``, so that output files do not overlap."""
        num_files = min(self.cells // CELLS_PER_FILE, len(self.quantiles or ()))
        boundaries = [
            self.quantiles[i * len(self.quantiles) // num_files]
            for i in range(1, num_files)
        ]
        boundaries_expr = (
            f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
        )
        rows = derive(rows, task="0")
        for step in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
            rows = derive(
                rows,
                task=f"task + if(get({boundaries_expr}, task + {step - 1}) <= {_cell_sort_key(cell_col)}, {step}, 0)",
            )
        return derive(
            rows,
            task=f"int(pmod(bigint(hash({', '.join(partition_cols)})) + task, {get_task_count(rows)}))",
        )

    def spread(self, rows: DataFrame, *partition_cols: str) -> DataFrame:
        """Repartition ``rows`` so that each cell range of an output partition goes to a different task."""
        return (
            self.with_task(rows, "h3_index", *partition_cols)
            .repartitionById(get_task_count(rows), "task")
            .drop("task")
        )


SINGLE_RANGE = CellRanges(0, None)
