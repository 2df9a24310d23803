"""Tile a grid into small overlapping patches, so that neighbours can be read from a single row.

Interpolation and raster stencils both need the points around a position. A self-join would shuffle
the grid once per neighbour. Instead, each point is assigned to the patch that owns it and replicated
to the few patches whose halo contains it, so reading a neighbour is an array lookup. A patch has a
fixed number of slots, so group size stays bounded for any run, region or number of duplicate rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ridgecast.functions import derive, add_optimizer_barrier, aliased_columns

PATCH_KEY = ("patch_y", "patch_x")


def _filter_to_patches(df: DataFrame, patch_filter: DataFrame | None) -> DataFrame:
    return (
        df if patch_filter is None else df.join(patch_filter, [*PATCH_KEY], "left_semi")
    )


@dataclass(frozen=True)
class Tiling:
    """Patches that own 2^bits by 2^bits points, with a halo of ``before`` (south, west) and ``after`` points.

    ``period`` is the number of columns after which the grid wraps; the patch size must divide it.
    A slot is a point's row-major index in its patch, halo included, starting from the south-west.
    """

    bits: int
    before: int = 0
    after: int = 0
    period: int | None = None

    @property
    def size(self) -> int:
        return 1 << self.bits

    @property
    def side(self) -> int:
        return self.before + self.size + self.after

    def origin(self, patch_index: str) -> str:
        """Return SQL for the grid index of a patch's first row or column of slots."""
        return f"({patch_index} * {self.size} - {self.before})"

    def wrapped(self, patch_x: str) -> str:
        """Return SQL that wraps a patch column index around the grid's period, if it has one."""
        return (
            f"pmod({patch_x}, {self.period // self.size})" if self.period else patch_x
        )

    def owner(self, iy: str, ix: str) -> dict[str, str]:
        """Return SQL expressions for the patch that owns a point and the point's slot in it."""
        row, column = (
            f"(({index} & {self.size - 1}) + {self.before})" for index in (iy, ix)
        )
        return {
            "patch_y": f"shiftright({iy}, {self.bits})",
            "patch_x": self.wrapped(f"shiftright({ix}, {self.bits})"),
            "slot": f"{row} * {self.side} + {column}",
        }

    def seeing(self, min_index: str, max_index: str) -> str:
        """Return SQL for the patch rows or columns that overlap an inclusive index range, halo included."""
        first_patch = f"shiftright({min_index} - {self.after}, {self.bits})"
        return f"sequence({first_patch}, shiftright({max_index} + {self.before}, {self.bits}))"

    def _reached(self, index: str) -> str:
        return f"explode({self.seeing(index, index)})"

    def _scatter_rows(self, points: DataFrame) -> DataFrame:
        points = derive(points, patch_y=self._reached("iy"))
        return derive(points, slot_row=f"iy - {self.origin('patch_y')}")

    def _scatter_columns(self, points: DataFrame) -> DataFrame:
        points = derive(points, patch_x=self._reached("ix"))
        return derive(
            points,
            slot_column=f"ix - {self.origin('patch_x')}",
            patch_x=self.wrapped("patch_x"),
        )

    def scatter(self, points: DataFrame) -> DataFrame:
        """Replicate each point (``iy``, ``ix``) to every patch that contains it, and add its ``slot`` there."""
        points = self._scatter_columns(self._scatter_rows(points))
        return derive(points, slot=f"slot_row * {self.side} + slot_column").drop(
            "slot_row", "slot_column"
        )

    def sparse(
        self,
        points: DataFrame,
        keys: Sequence[str],
        fields: Sequence[str],
        patch_filter: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per patch, with a ``points`` array of its occupied slots and their fields.

        Duplicate rows, and patches that are not in ``patch_filter``, are dropped before the shuffle.
        """
        entries = derive(
            _filter_to_patches(self.scatter(points), patch_filter),
            point=f"struct(slot, {', '.join(fields)})",
        )
        # The optimizer barrier keeps the struct in codegen; inlined into the aggregate, it would be interpreted.
        return (
            add_optimizer_barrier(entries, "point")
            .groupBy(*PATCH_KEY, *keys)
            .agg(*aliased_columns(points="collect_set(point)"))
        )

    def dense(
        self,
        points: DataFrame,
        keys: Sequence[str],
        field: str,
        patch_filter: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per patch, with a ``slots`` array of ``field`` by slot and null for missing points.

        A plain hash aggregate first packs each row of slots into an array, so only packed rows are shuffled.
        """
        pivot_exprs = ", ".join(
            f"max(if(slot_column = {column}, {field}, NULL))"
            for column in range(self.side)
        )
        strips = self._scatter_columns(points).groupBy("iy", "patch_x", *keys)
        strips = self._scatter_rows(
            strips.agg(*aliased_columns(strip=f"array({pivot_exprs})"))
        )
        strip_map_expr = "map_from_entries(collect_list(struct(slot_row, strip)))"
        patches = (
            _filter_to_patches(strips, patch_filter)
            .groupBy(*PATCH_KEY, *keys)
            .agg(*aliased_columns(strips=strip_map_expr))
        )
        strip_expr = f"coalesce(strips[position], array_repeat(NULL, {self.side}))"
        slots_expr = f"flatten(transform(sequence(0, {self.side - 1}), position -> {strip_expr}))"
        return derive(patches, slots=slots_expr).drop("strips")
