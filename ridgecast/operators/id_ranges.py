"""Represent sets of H3 cells as id ranges, so that scans of files sorted by cell can skip unrelated row groups."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from ridgecast.functions import (
    cell_ids,
    derive,
    add_optimizer_barrier,
    aliased_columns,
    over,
)

# A filter with this many spans still fits in the code that Spark generates for the scan.
DEFAULT_MAX_SPANS = 16
# Maximum number of ranges collected to the driver when choosing a filter's spans.
_MOST_RANGES = 1 << 16
# Ranges are merged within progressively larger blocks of 2^bits cells, until one block covers a whole resolution.
_BLOCK_BITS = (17, 34, 51)


def merge_ranges(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge each group's consecutive cells into maximal ranges: ``h3_res``, ``first_index``, ``last_index``, ``cells``.

    Cells are consecutive if no valid id of their resolution lies between them. Duplicates count once. No group is
    sorted in a single task: only ranges that touch a block boundary are merged again in the next larger block.
    """
    group_keys = [*keys, "h3_res"]
    ranges = cells.selectExpr(
        *group_keys, "h3_index AS first_index", "h3_index AS last_index"
    )
    ranges = derive(
        add_optimizer_barrier(derive(ranges, low=cell_ids.rank("first_index")), "low"),
        high="low",
    )
    for prev_bits, bits in zip((0, *_BLOCK_BITS), _BLOCK_BITS):
        is_at_boundary = (
            f"low % {1 << prev_bits}L = 0 OR (high + 1) % {1 << prev_bits}L = 0"
        )
        ranges = derive(
            ranges, block=f"if({is_at_boundary}, shiftright(low, {bits}), -1 - low)"
        )
        block_window = over([*group_keys, "block"], "low")
        ranges = derive(
            ranges, starts=f"coalesce(low > lag(high) {block_window} + 1, true)"
        )
        ranges = derive(ranges, stretch=f"count_if(starts) {block_window}").groupBy(
            *group_keys, "block", "stretch"
        )
        bound_aggs = {
            "first_index": "min",
            "low": "min",
            "last_index": "max",
            "high": "max",
        }
        ranges = ranges.agg(
            *aliased_columns(
                **{name: f"{agg}({name})" for name, agg in bound_aggs.items()}
            )
        )
    return ranges.selectExpr(
        *group_keys, "first_index", "last_index", "high - low + 1 AS cells"
    )


def to_single_cell_ranges(cells: DataFrame) -> DataFrame:
    """Convert each ``h3_index`` to a single-cell range."""
    return cells.selectExpr("h3_index AS first_index", "h3_index AS last_index")


def join_on_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each row to every range that contains its ``h3_index``, using an equi-join on blocks of ids.

    Each range is exploded to the blocks it overlaps (at most 65, since the block size scales with its length).
    Each row is exploded to one block per block size in use.
    """
    ranges = derive(
        ranges, block_bits="int(log2(last_index - first_index + 1) / 6) * 6"
    )
    distinct_block_bits = ranges.selectExpr(
        "sort_array(collect_set(block_bits))"
    ).first()[0] or [0]
    blocks_expr = "explode(sequence(shiftright(first_index, block_bits), shiftright(last_index, block_bits)))"
    rows = derive(
        rows, block_bits=f"explode(array({', '.join(map(str, distinct_block_bits))}))"
    )
    rows = derive(rows, block="shiftright(h3_index, block_bits)")
    candidates_df = rows.join(
        derive(ranges, block=blocks_expr), ["block_bits", "block"]
    )
    return candidates_df.filter("h3_index BETWEEN first_index AND last_index").drop(
        "block_bits", "block"
    )


def compute_covering_spans(ranges: DataFrame, max_spans: int) -> list[tuple[int, int]]:
    """Cover all ranges with at most ``max_spans`` sorted, disjoint id spans by merging across the smallest gaps."""
    for bits in range(0, 60, 6):
        block_bounds = ranges.groupBy(
            *aliased_columns(block=cell_ids.id_block("first_index", bits))
        )
        block_bounds = block_bounds.agg(
            *aliased_columns(
                first_index="min(first_index)", last_index="max(last_index)"
            )
        )
        bounds_table = (
            block_bounds.filter("block IS NOT NULL")
            .drop("block")
            .orderBy("first_index")
            .limit(_MOST_RANGES + 1)
            .toArrow()
        )
        if len(bounds_table) <= _MOST_RANGES:
            break
    if not len(bounds_table):
        return []
    starts = np.asarray(bounds_table["first_index"])
    ends = np.maximum.accumulate(bounds_table["last_index"])
    # Measure each gap in ids at the resolution of the range that follows it.
    gaps = (starts[1:] - ends[:-1]) >> (45 - 3 * (starts[1:] >> 52 & 15))
    widest_gap_indices = np.argsort(-gaps, kind="stable")[: max_spans - 1]
    split_indices = np.sort(widest_gap_indices[gaps[widest_gap_indices] > 1])
    return list(
        zip(
            starts[np.r_[0, split_indices + 1]].tolist(),
            ends[np.r_[split_indices, -1]].tolist(),
        )
    )


def _exclude_gaps_predicate(spans: Sequence[tuple[int, int]]) -> str:
    """Build a binary search over the spans from simple comparisons, which Parquet can test against min/max stats."""
    if len(spans) == 1:
        return "true"
    lower = spans[: len(spans) // 2]
    upper = spans[len(spans) // 2 :]
    below_gap = f"h3_index <= {lower[-1][1]}L"
    above_gap = f"h3_index >= {upper[0][0]}L"
    return f"({below_gap} AND {_exclude_gaps_predicate(lower)} OR {above_gap} AND {_exclude_gaps_predicate(upper)})"


def build_pushdown_filter(ranges: DataFrame, max_spans: int = DEFAULT_MAX_SPANS) -> str:
    """Build a Parquet pushdown predicate on ``h3_res`` and ``h3_index`` that matches every row in the ranges.

    With more than ``max_spans`` ranges, it also matches some rows between nearby ranges, so a join must follow.
    """
    spans = compute_covering_spans(ranges, max_spans)
    if not spans:
        return "false"
    resolutions = {
        res & 15
        for first, last in spans
        for res in range(first >> 52, (last >> 52) + 1)
    }
    conditions = [
        f"h3_res IN ({', '.join(map(str, sorted(resolutions)))})",
        f"h3_index >= {spans[0][0]}L AND h3_index <= {spans[-1][1]}L",
        _exclude_gaps_predicate(spans),
    ]
    if len(spans) > DEFAULT_MAX_SPANS:
        # A lambda excludes the filter from whole-stage codegen, where the method would be too large to JIT-compile.
        conditions.append("exists(array(h3_index), id -> id IS NOT NULL)")
    return " AND ".join(conditions)


def prune_to_cells(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Filter to the given cells, skipping unrelated row groups. The result may include some other cells."""
    return rows.filter(build_pushdown_filter(to_single_cell_ranges(cells)))
