"""Partition a job's cells across tasks before they are expanded by run and step.

Output rows far outnumber a job's cells and grid nodes, so only the cells and nodes are shuffled, and each row is
produced in the task that aggregates and writes it. Runs are independent, so a large job processes them in batches
and needs shuffle and checkpoint storage for only one batch at a time.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgecast.functions import derive, aliased_columns, text
from ridgecast.schema import RUN_KEY
from ridgecast.session import CheckpointScope, checkpoint

# Each task sorts its rows before writing. This many rows take about 350 MB, small enough to avoid spilling.
ROWS_PER_TASK = 1_000_000
WAVES_PER_BATCH = 2
# Fewer cells would produce small files, so when there are many runs, a lot's runs are split across several tasks.
LEAST_CELLS_PER_LOT = 8192


class RunBatch(NamedTuple):
    """A batch of runs: ``runs`` is the SQL predicate that selects them and ``steps`` is their total step count."""

    runs: str
    steps: int


def _run_lower_bound_predicate(init_time: str, model: str) -> str:
    """Express ``(init_time, model) >= bound`` as simple comparisons, so pushdown skips other runs' row groups."""
    return f"(init_time > {text(init_time)} OR init_time = {text(init_time)} AND model >= {text(model)})"


def plan_batches(steps: DataFrame, cells: int) -> list[RunBatch]:
    """Split materialized ``steps``, each producing up to ``cells`` rows, into batches of whole runs.

    Each batch is sized to keep all cores busy for a few waves of tasks. Collects one row per batch to the driver.
    """
    parallelism = steps.sparkSession.sparkContext.defaultParallelism
    total_steps = steps.count()
    num_batches = min(
        math.ceil(
            cells * total_steps / (WAVES_PER_BATCH * parallelism * ROWS_PER_TASK)
        ),
        total_steps,
    )
    if num_batches <= 1:
        return [RunBatch("true", total_steps)]
    partitioned_df = steps.dropna(subset=RUN_KEY).repartitionByRange(
        num_batches, "init_time", "model"
    )
    batches = derive(partitioned_df, turn="spark_partition_id()").groupBy("turn")
    batches = batches.agg(
        *aliased_columns(run="min(struct(init_time, model))", steps="count(*)")
    )
    batches = sorted(
        batches.selectExpr(
            "turn", "string(run.init_time) AS init_time", "run.model", "steps"
        ).collect()
    )
    bounds = pairwise(
        [
            "true",
            *(
                _run_lower_bound_predicate(batch.init_time, batch.model)
                for batch in batches[1:]
            ),
            "false",
        ]
    )
    return [
        RunBatch(f"{start} AND NOT {end}", batch.steps)
        for batch, (start, end) in zip(batches, bounds)
    ]


@dataclass(frozen=True)
class Lots:
    """Target cells range-partitioned into ``count`` lots, identified by the ``lot`` column of ``targets``.

    Each lot's runs are hash-partitioned across ``shifts`` tasks.
    """

    targets: DataFrame
    count: int
    shifts: int
    scratch: CheckpointScope

    @classmethod
    def of(
        cls, targets: DataFrame, steps: int, scratch: CheckpointScope, *order_by: str
    ) -> "Lots":
        """Range-partition materialized targets, each producing up to ``steps`` rows, by ``order_by``.

        Targets with equal sort keys stay in the same lot.
        """
        tasks_per_lot = max(math.ceil(steps * LEAST_CELLS_PER_LOT / ROWS_PER_TASK), 1)
        parallelism = targets.sparkSession.sparkContext.defaultParallelism
        num_waves = max(
            math.ceil(targets.count() * steps / ROWS_PER_TASK / parallelism), 1
        )
        num_lots = math.ceil(num_waves * parallelism / tasks_per_lot)
        partitioned_df = derive(
            targets.repartitionByRange(num_lots, *map(F.expr, order_by)),
            lot="spark_partition_id()",
        )
        return cls(checkpoint(partitioned_df), num_lots, tasks_per_lot, scratch)

    def in_all_shifts(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every ``task`` of its ``lot``."""
        return derive(
            rows,
            task=f"explode(sequence(lot * {self.shifts}, (lot + 1) * {self.shifts} - 1))",
        ).drop("lot")

    def in_own_shift(self, rows: DataFrame) -> DataFrame:
        """Replace each row's ``lot`` with the ``task`` that its run key hashes to within that lot."""
        return derive(
            rows,
            task=f"lot * {self.shifts} + pmod(hash({', '.join(RUN_KEY)}), {self.shifts})",
        ).drop("lot")

    def keep(self, rows: DataFrame, *order_by: str) -> DataFrame:
        """Repartition by ``task`` and checkpoint, so joins and aggregations whose keys include it need no shuffle."""
        partitioned_df = rows.repartitionById(self.count * self.shifts, "task")
        return self.scratch.keep(
            partitioned_df.sortWithinPartitions(*order_by)
            if order_by
            else partitioned_df
        )
