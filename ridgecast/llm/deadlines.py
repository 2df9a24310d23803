"""Earliest-deadline-first scheduling of single-slot jobs in Spark SQL, without simulating slots sequentially.

A job never waits for a lower-priority one. The higher-priority half of the jobs therefore fills exactly the slots
in which its queue is non-empty, which a running sum identifies, and the other half gets the rest. Both halves are
split recursively until each group (a ``band``) is small enough to be scheduled within one row.
"""

from itertools import accumulate
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgecast.functions import derive, aliased_columns, over
from ridgecast.llm.frames import release, stored
from ridgecast.operators.skew import broadcast_if_small
from ridgecast.session import get_task_count

# monotonically_increasing_id() stores the row number within the partition in this many low bits.
_ROW_ID_BITS = 33


def _preceding_rows_window(partition_cols: list[str], order_by: str) -> str:
    """Return a window clause over all preceding rows, excluding the current row."""
    return f"{over(partition_cols, order_by)[:-1]} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _with_row_numbers(df: DataFrame, *order_cols: str) -> tuple[DataFrame, int]:
    """Return the rows with a zero-based ``number`` in ``order_cols`` order (nulls last), and the row count."""
    sorted_df = df.orderBy(*map(F.asc_nulls_last, order_cols))
    df = stored(derive(sorted_df, number="monotonically_increasing_id()"))
    partition_id = F.shiftright("number", _ROW_ID_BITS).cast("int")
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return (
        df.withColumn(
            "number", partition_offset + F.col("number") % (1 << _ROW_ID_BITS)
        ),
        offsets[-1],
    )


def _find_busy_slots(jobs_df: DataFrame, slots_per_range: int) -> DataFrame:
    """Return the ``time`` of each slot in which a job runs. The result does not depend on job priority."""
    arrivals_df, _ = _with_row_numbers(
        jobs_df.select("band", "release", "number"), "release", "number"
    )
    arrivals_df = derive(
        arrivals_df, range=f"number DIV {slots_per_range}", idle="release - number"
    )
    ranges_df = arrivals_df.groupBy("band", "range").agg(
        *aliased_columns(idle="max(idle)")
    )
    carry_df = broadcast_if_small(
        ranges_df.selectExpr(
            "range", f"max(idle) {_preceding_rows_window(['band'], 'range')} AS carried"
        )
    )
    time_expr = (
        f"number + greatest(carried, max(idle) {over(['range'], 'number')}) AS time"
    )
    return arrivals_df.join(carry_df, "range").selectExpr("band", time_expr)


def _bisect_bands(
    events_df: DataFrame, half_size: int, slots_per_range: int
) -> DataFrame:
    """Split each ``band`` of ``2 * half_size`` jobs in two, along with its slots (events with a null ``number``)."""
    step_expr = f"CASE WHEN number IS NULL THEN -1 WHEN number < band + {half_size} THEN 1 ELSE 0 END"
    keys = ["band", "range"]
    order_by = "time, is_slot"
    events_df = derive(events_df, range=f"time DIV {slots_per_range}", step=step_expr)
    # Pre-aggregate jobs by release time, because every source may release a job at the same time.
    steps = events_df.filter("step != 0").groupBy(
        *keys, "time", *aliased_columns(is_slot="number IS NULL")
    )
    steps = derive(
        steps.agg(*aliased_columns(step="sum(step)")),
        level=f"sum(step) {over(keys, order_by)}",
    )
    steps = stored(
        derive(steps, lowest=f"min(level) {_preceding_rows_window(keys, order_by)}")
    )

    ranges_df = steps.groupBy(*keys).agg(
        *aliased_columns(change="sum(step)", dip="min(level)")
    )
    ranges_df = derive(
        ranges_df, start=f"sum(change) {over(['band'], 'range')} - change"
    )
    backlog_df = ranges_df.selectExpr(
        *keys,
        f"start - least(0, min(start + dip) {_preceding_rows_window(['band'], 'range')}) AS queued",
    )
    slots_df = steps.filter("is_slot").join(backlog_df, keys)
    slots_df = slots_df.selectExpr(
        f"band + if(level < least(-queued, lowest), {half_size}, 0)",
        "time",
        "bigint(NULL)",
    )
    jobs_df = events_df.filter("number IS NOT NULL").selectExpr(
        f"band + if(step = 0, {half_size}, 0) AS band", "time", "number"
    )
    bisected_df = stored(jobs_df.union(slots_df).hint("rebalance"))
    release(steps)
    return bisected_df


def _assign_slots(events_df: DataFrame) -> DataFrame:
    """Return ``number`` and ``slot``. In priority order, each job takes its band's first free slot at or after release."""
    # Bands are small but compute-heavy, so repartition explicitly to stop Spark coalescing partitions by size.
    events_df = events_df.repartition(get_task_count(events_df), "band")
    bands_df = events_df.groupBy("band").agg(
        *aliased_columns(
            jobs="sort_array(collect_list(struct(number, time)) FILTER (WHERE number IS NOT NULL))",
            slots="sort_array(collect_list(time) FILTER (WHERE number IS NULL))",
        )
    )
    assigned_slots_expr = """aggregate(
        jobs.time,
        struct(slots AS free, cast(array() AS array<long>) AS taken),
        (state, released) -> transform(
            array(filter(state.free, slot -> slot >= released)[0]),
            slot -> struct(array_remove(state.free, slot) AS free, array_append(state.taken, slot) AS taken))[0],
        state -> state.taken)"""
    assignments_df = bands_df.selectExpr(
        "band", f"posexplode({assigned_slots_expr}) AS (place, slot)"
    )
    return assignments_df.selectExpr("band + place AS number", "slot")


def earliest_deadline_first(
    jobs_df: DataFrame, tie_break_col: str, jobs_per_band: int = 1024
) -> DataFrame:
    """Add each job's ``slot``, where every slot runs the already released job with the earliest ``deadline``.

    ``release`` times start at 0. Equal deadlines are ordered by ``tie_break_col``, nulls last. ``jobs_per_band``
    sets the size of the groups scheduled within one row and does not affect the result.
    """
    jobs_df, n_jobs = _with_row_numbers(
        derive(jobs_df, band="0L"), "deadline", tie_break_col
    )
    # Running aggregates are computed within slot ranges, then carried across ranges. This keeps both windows small.
    slots_per_range = isqrt(n_jobs) + 1
    arrivals_df = jobs_df.selectExpr("band", "release AS time", "number")
    events_df = stored(
        arrivals_df.unionByName(
            _find_busy_slots(jobs_df, slots_per_range), allowMissingColumns=True
        )
    )
    for level in reversed(range((max(n_jobs - 1, 0) // jobs_per_band).bit_length())):
        events_df, previous_df = (
            _bisect_bands(events_df, jobs_per_band << level, slots_per_range),
            events_df,
        )
        release(previous_df)
    return jobs_df.join(broadcast_if_small(_assign_slots(events_df)), "number").drop(
        "band", "number"
    )
