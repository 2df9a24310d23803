"""Interpolate the quarter-degree grid onto scattered points, handling longitude wraparound."""

import math
from collections.abc import Sequence
from copy import copy
from typing import Protocol

from pyspark.sql import DataFrame

from ridgecast.functions import derive, add_optimizer_barrier, aliased_columns, stack
from ridgecast.functions.angles import length
from ridgecast.functions.numeric import finite_or_null, nan_to_null
from ridgecast.operators import slices
from ridgecast.operators.lots import Lots
from ridgecast.operators.patches import PATCH_KEY, Tiling
from ridgecast.operators.skew import Lookup, broadcast_if_small
from ridgecast.schema import (
    LONGITUDE_NODE_COUNT,
    NODES_PER_DEGREE,
    RUN_KEY,
    RUN_STEP_KEY,
    get_variable_columns,
)
from ridgecast.session import get_task_count

TARGETS_PER_PART = 2048

_QUAD_TILING = Tiling(bits=3, after=1, period=LONGITUDE_NODE_COUNT)
_LAST_QUAD_ROW = 90 * NODES_PER_DEGREE - 1

# Maps each corner of a quad to its slot offset from the south-west corner and its bilinear weight.
_CORNERS = {
    "south_west": (0, "(1 - northward) * (1 - eastward)"),
    "south_east": (1, "(1 - northward) * eastward"),
    "north_west": (_QUAD_TILING.side, "northward * (1 - eastward)"),
    "north_east": (_QUAD_TILING.side + 1, "northward * eastward"),
}


def with_node_indices(grid: DataFrame) -> DataFrame:
    """Add the node indices ``iy`` and ``ix``, counted from the equator and from longitude 0."""
    return derive(
        grid,
        iy=f"int(rint(lat * {NODES_PER_DEGREE}))",
        ix=f"int(rint(lon * {NODES_PER_DEGREE}))",
    )


def locate(targets: DataFrame, tiling: Tiling = _QUAD_TILING) -> DataFrame:
    """Replace ``lat`` and ``lon`` with the south-west node's patch and slot, and the fractional offsets from it.

    This runs once per target, before the join fans targets out across runs and steps.
    """
    y = f"lat * {NODES_PER_DEGREE}"
    x = f"lon * {NODES_PER_DEGREE}"
    iy = f"int(least(floor({y}), {_LAST_QUAD_ROW}))"
    ix = f"int(floor({x}))"
    located = derive(
        targets, northward=f"{y} - {iy}", eastward=f"{x} - {ix}", **tiling.owner(iy, ix)
    )
    return located.drop("lat", "lon")


class Targets:
    """Located targets, computed once, and the ``patches`` that contain them.

    A city at a fine resolution puts a million targets in one patch, multiplied by every run and step.
    Skewed patches are therefore salted into parts, each with a copy of the patch's nodes. ``keys`` identify a patch.
    """

    def __init__(self, located: DataFrame, keys: Sequence[str] = PATCH_KEY):
        self._located = Lookup.of(located)
        self.keys = [*keys]
        part_counts = self._located.rows.groupBy(*keys).agg(
            *aliased_columns(parts=f"int(ceil(count(*) / {TARGETS_PER_PART}))")
        )
        part_counts = Lookup.of(part_counts, is_crowded="any(parts > 1)")
        self.patches = part_counts.side
        self.is_crowded = bool(part_counts.figures["is_crowded"])

    @property
    def is_joined_by_patch(self) -> bool:
        """Whether the targets are too large to broadcast and are spread over many patches without skew."""
        return not self._located.is_small and not self.is_crowded

    def among(self, keys: DataFrame) -> "Targets":
        """Return the targets that match a row of ``keys``, which has a subset of the patch key columns."""
        filtered = copy(self)
        filtered._located = self._located.narrowed(
            self._located.rows.join(keys, keys.columns, "left_semi")
        )
        return filtered

    def assemble(self, slices_df: DataFrame, tiling: Tiling) -> DataFrame:
        """Assemble slices into patches. If ``meet`` would shuffle them again, repartition once for both steps."""
        partitioned = (
            slices_df.repartition(*self.keys) if self.is_joined_by_patch else slices_df
        )
        return slices.assemble(partitioned, tiling, [*self.keys, *RUN_STEP_KEY])

    def meet(self, patches: DataFrame) -> DataFrame:
        """Join each row of ``patches`` to the targets in that patch."""
        if not self.is_crowded:
            return patches.join(self._located.side, self.keys)
        salted_targets = derive(
            self._located.rows.join(self.patches, self.keys),
            part="pmod(hash(*), parts)",
        ).drop("parts")
        replicated_patches = derive(
            patches.join(self.patches, self.keys),
            part="explode(sequence(0, parts - 1))",
        ).drop("parts")
        # The join's output is much larger than its input, so the input size must not determine the task count.
        replicated_patches = replicated_patches.repartition(
            get_task_count(patches), *self.keys, "part"
        )
        target_side = (
            self._located.narrowed(salted_targets).side
            if self._located.is_small
            else salted_targets.hint("merge")
        )
        return replicated_patches.join(target_side, [*self.keys, "part"]).drop("part")

    def meet_in_lots(self, patches: DataFrame, lots: Lots) -> DataFrame:
        """Join like ``meet``, but in each lot's ``task``, replicating the quad corners that its targets need.

        Both sides are materialized and co-partitioned by task, so the join can be recomputed without a shuffle.
        """
        targets = self._located.rows
        corner_slots = ", ".join(f"slot + {offset}" for offset, _ in _CORNERS.values())
        quads = (
            targets.select(*self.keys, "lot", "slot")
            .distinct()
            .groupBy(*self.keys, "lot")
        )
        required_slots = quads.agg(
            *aliased_columns(
                needed=f"array_distinct(flatten(collect_list(array({corner_slots}))))"
            )
        )
        required_slots = required_slots.hint(
            "broadcast" if self._located.is_small else "shuffle_hash"
        )
        replicated_patches = slices.trim_patches(
            patches.join(required_slots, self.keys), _QUAD_TILING
        )
        replicated_patches = lots.keep(
            lots.in_own_shift(replicated_patches), *RUN_KEY, *PATCH_KEY, "step"
        )
        return replicated_patches.join(
            lots.keep(lots.in_all_shifts(targets)).hint("shuffle_hash"),
            ["task", *self.keys],
        )


class Grid(Protocol):
    """Interface for forecast runs that can be interpolated, regardless of their storage format."""

    variables: list[str]

    def locate(self, targets: DataFrame) -> Targets:
        """Find the patch and quad of every target (``lat``, ``lon``)."""

    def patches(self, targets: Targets) -> DataFrame:
        """Return one row per run, step and patch with a target, in the format of ``slices.assemble``."""

    def only(self, run_filter: str, targets: Targets) -> tuple["Grid", Targets]:
        """Return the runs that match a SQL predicate, and the located targets that those runs cover."""


def pack_patches(nodes: DataFrame, tiling: Tiling, targets: Targets) -> DataFrame:
    """Pack indexed nodes into patches. Nodes that no target needs are dropped before any shuffle."""
    required_nodes = tiling.scatter(nodes).join(
        targets.patches, targets.keys, "left_semi"
    )
    return targets.assemble(
        slices.pack_nodes(required_nodes, [*targets.keys, *RUN_STEP_KEY]), tiling
    )


def build_node_patches(grid: DataFrame, targets: Targets) -> DataFrame:
    """Pack ingested grid rows into one row per run, step and two-degree patch with a target."""
    return pack_patches(with_node_indices(grid), _QUAD_TILING, targets)


class NodeGrid:
    """The quarter-degree grid backed by ingested rows, one per run, step and node."""

    def __init__(self, nodes: DataFrame):
        self._nodes = nodes
        self.variables = get_variable_columns(nodes.columns)

    def locate(self, targets: DataFrame) -> Targets:
        return Targets(locate(targets))

    def patches(self, targets: Targets) -> DataFrame:
        return build_node_patches(self._nodes, targets)

    def only(self, run_filter: str, targets: Targets) -> tuple[Grid, Targets]:
        return NodeGrid(self._nodes.filter(run_filter)), targets


class ArrayGrid:
    """The quarter-degree grid backed by source file chunks (``chunks.select_valid_chunks``), never exploded into rows."""

    def __init__(self, chunks: DataFrame, variables: Sequence[str]):
        self._bands = slices.bands(chunks, _QUAD_TILING)
        self.variables = get_variable_columns(variables)

    def locate(self, targets: DataFrame) -> Targets:
        return Targets(locate(targets))

    def patches(self, targets: Targets) -> DataFrame:
        slices_df = slices.split_bands(
            self._bands.join(targets.patches, "patch_y", "left_semi"),
            _QUAD_TILING,
            self.variables,
        )
        return targets.assemble(
            slices_df.join(targets.patches, targets.keys, "left_semi"), _QUAD_TILING
        )

    def only(self, run_filter: str, targets: Targets) -> tuple[Grid, Targets]:
        filtered = copy(self)
        filtered._bands = self._bands.filter(run_filter)
        return filtered, targets

    def within_reach(self, cells: DataFrame) -> DataFrame:
        """Keep the cells in patches that have a node, since no other cell can get a value. Reads no grid values."""
        extents = self._bands.select("patch_y", "west", "east").distinct()
        covered_patches = derive(
            extents, across=f"explode({_QUAD_TILING.seeing('west', 'east')})"
        )
        covered_patches = broadcast_if_small(
            covered_patches.select(
                "patch_y", *aliased_columns(patch_x=_QUAD_TILING.wrapped("across"))
            ).distinct()
        )
        located = locate(derive(cells, centre="struct(lat, lon)")).join(
            covered_patches, [*PATCH_KEY], "left_semi"
        )
        return located.select("*", "centre.*").select(*cells.columns)


def as_grid(grid: Grid | DataFrame) -> Grid:
    """Wrap a DataFrame of ingested quarter-degree rows in a ``NodeGrid``; return a ``Grid`` unchanged."""
    return NodeGrid(grid) if isinstance(grid, DataFrame) else grid


def join_corners(
    patches: DataFrame, targets: Targets, lots: Lots | None = None
) -> DataFrame:
    """Return one row per run, step and located target with at least one corner node, with each corner's array index.

    A target flagged with ``needs_quad`` must have a node at all four corners.
    """

    def value_index_expr(offset: int | str) -> str:
        return f"coalesce(get(places, slot + {offset}), -1) & {(1 << slices.PLACE_BITS) - 1}"

    corners = derive(
        targets.meet_in_lots(patches, lots) if lots else targets.meet(patches),
        nearest=value_index_expr(
            f"if(northward > 0.5D, {_QUAD_TILING.side}, 0) + if(eastward > 0.5D, 1, 0)"
        ),
        **{
            corner: value_index_expr(offset) for corner, (offset, _) in _CORNERS.items()
        },
        **{
            f"{corner}_weight": f"coalesce({weight}, 0D)"
            for corner, (_, weight) in _CORNERS.items()
        },
    ).drop("places", "slot", "northward", "eastward")
    corners = add_optimizer_barrier(
        corners, "nodes", in_place="task" in corners.columns
    )
    has_any_corner, has_all_corners = (
        f"{func}({', '.join(_CORNERS)}) < nodes" for func in ("least", "greatest")
    )
    has_nodes = (
        f"if(needs_quad, {has_all_corners}, {has_any_corner})"
        if "needs_quad" in corners.columns
        else has_any_corner
    )
    return corners.filter(has_nodes).drop("nodes", "needs_quad")


def _get_cell_corners(grid: Grid, cells: DataFrame) -> DataFrame:
    targets = grid.locate(cells)
    return join_corners(grid.patches(targets), targets)


def _bilinear_expr(variable: str) -> str:
    return " + ".join(
        f"{corner}_weight * get({variable}, {corner})" for corner in _CORNERS
    )


def interpolate_bilinear(corners: DataFrame) -> DataFrame:
    """Interpolate each variable bilinearly, falling back to the nearest corner if any corner has no value."""
    value_exprs = {
        name: f"coalesce({_bilinear_expr(name)}, get({name}, nearest))"
        for name in get_variable_columns(corners.columns)
    }
    interpolated = derive(corners, **value_exprs).drop(
        "nearest", *_CORNERS, *(f"{corner}_weight" for corner in _CORNERS)
    )
    return add_optimizer_barrier(
        interpolated, "step", in_place="task" in interpolated.columns
    )


def bilinear(grid: Grid | DataFrame, targets: DataFrame) -> DataFrame:
    """Interpolate the grid's variables at every target (``lat``, ``lon``), per run and step."""
    interpolated = interpolate_bilinear(
        _get_cell_corners(grid := as_grid(grid), targets)
    )
    return interpolated.select(
        *RUN_STEP_KEY, *targets.drop("lat", "lon").columns, *grid.variables
    )


def build_fill_report(grid: DataFrame, targets: DataFrame) -> DataFrame:
    """Count the ``bilinear`` values that are interpolated, nearest-filled or missing, per run and variable."""
    variables = get_variable_columns(grid.columns)
    count_exprs = {
        f"blended_{name}": f"count({_bilinear_expr(name)})" for name in variables
    }
    count_exprs |= {
        f"valued_{name}": f"count(get({name}, nearest))" for name in variables
    }
    by_run = _get_cell_corners(NodeGrid(grid), targets).groupBy(*RUN_KEY)
    outcome_exprs = {
        name: [
            f"blended_{name}",
            f"valued_{name} - blended_{name}",
            f"n_rows - valued_{name}",
        ]
        for name in variables
    }
    return by_run.agg(*aliased_columns(n_rows="count(*)", **count_exprs)).selectExpr(
        *RUN_KEY,
        stack(outcome_exprs, "var_name", "blended", "nearest_filled", "missing"),
    )


def compute_kernel_radius(value_range: float, tolerance: float) -> int:
    """Return the kernel radius, in nodes, that keeps a Gaussian mean's truncation error within ``tolerance``.

    Nodes further than n on either axis have a total weight below 4 exp(-n^2), and the nearest node has
    a weight of at least 1/e, so truncating changes the mean by less than 4e exp(-n^2) times the range.
    """
    return max(
        2,
        math.ceil(math.sqrt(math.log(max(4 * math.e * value_range / tolerance, 1.0)))),
    )


def interpolate_gaussian(
    grid: DataFrame, targets: DataFrame, variable: str, tolerance: float = 0.01
) -> DataFrame:
    """Smooth ``variable`` onto the targets with a Gaussian kernel one node spacing wide.

    A target is returned only if a node with a value lies within one spacing of it.
    """
    nodes = with_node_indices(grid.filter(f"{nan_to_null(variable)} IS NOT NULL"))
    value_range = nodes.selectExpr(
        f"max({finite_or_null(variable)}) - min({finite_or_null(variable)})"
    ).first()[0]
    radius = compute_kernel_radius(value_range or 0.0, tolerance)
    tiling = Tiling(
        bits=4, before=radius - 1, after=radius, period=LONGITUDE_NODE_COUNT
    )
    offsets = dict(enumerate(range(1 - radius, radius + 1)))

    # The kernel is separable: each node's weight is the product of a row weight and a column weight.
    axis_weights = {
        f"{direction}_{i}": f"coalesce(exp(-pow({offset} - {direction}, 2)), 0D)"
        for direction in ("northward", "eastward")
        for i, offset in offsets.items()
    }
    located = Targets(derive(locate(targets, tiling), **axis_weights))
    df = located.meet(tiling.dense(nodes, RUN_STEP_KEY, variable, located.patches))
    df = derive(df, total="0D", weight="0D", is_near="false")
    for row, dy in offsets.items():
        node_values = {
            i: f"get(slots, slot + {dy * tiling.side + dx})"
            for i, dx in offsets.items()
        }
        row_total = " + ".join(
            f"coalesce(eastward_{i} * {node_values[i]}, 0D)" for i in offsets
        )
        row_weight = " + ".join(
            f"if({node_values[i]} IS NULL, 0D, eastward_{i})" for i in offsets
        )
        near_conditions = [
            f"({node_values[i]} IS NOT NULL AND {length(f'{dx} - eastward', f'{dy} - northward')} <= 1)"
            for i, dx in offsets.items()
            if max(abs(dy), abs(dx)) <= 1
        ]
        df = derive(
            add_optimizer_barrier(df, "is_near"),
            total=f"total + northward_{row} * ({row_total})",
            weight=f"weight + northward_{row} * ({row_weight})",
            is_near=" OR ".join(["is_near", *near_conditions]),
        )
    smoothed = add_optimizer_barrier(df, "is_near").filter("is_near")
    return smoothed.selectExpr(
        *RUN_STEP_KEY,
        *targets.drop("lat", "lon").columns,
        f"total / weight AS {variable}",
    )
