"""Derive terrain from elevation rasters: slope, aspect, ruggedness and topographic position index."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from ridgecast.functions import derive, add_optimizer_barrier, aliased_columns
from ridgecast.functions.angles import wind_direction, length
from ridgecast.functions.numeric import nan_to_null, number
from ridgecast.operators.patches import PATCH_KEY, Tiling
from ridgecast.operators.skew import (
    compute_salted_aggregates,
    join_crowded,
    join_lookup,
    with_salt,
)
from ridgecast.schema import TERRAIN_FIELDS
from ridgecast.session import checkpoint, get_task_count

METRES_PER_DEGREE = 111320.0

# Stencil radius of each field, in pixels.
_FIELD_RADIUS = {
    "elev": 0,
    "gx": 1,
    "gy": 1,
    "slope": 1,
    "aspect": 1,
    "tri": 1,
    "tpi": 2,
}
_EXTENT_AGGREGATES = {
    f"{agg}_{axis}": (agg, axis) for axis in ("iy", "ix") for agg in ("min", "max")
}
_PATCH_BITS = 4
CELLS_PER_PART = 4096


def _finite_difference_expr(prev_elev: str, next_elev: str, spacing: str) -> str:
    """Return SQL for a central difference, or a one-sided difference if only one neighbour exists."""
    return (
        f"coalesce(try_divide({next_elev} - {prev_elev}, 2 * {spacing}),"
        f" try_divide(coalesce({next_elev} - own, own - {prev_elev}), {spacing}))"
    )


def _with_window_sum(
    rows: DataFrame, tiling: Tiling, reach: int, term_fn: Callable[[str], str]
) -> DataFrame:
    """Add ``total``, the sum of ``term_fn`` over the elevations in a window of radius ``reach`` around each pixel.

    Positions outside the raster are clamped to the nearest edge pixel.
    """
    offsets = dict(enumerate(range(-reach, reach + 1)))

    def clamp_offset(axis: str, offset: int) -> str:
        return (
            f"greatest({offset}, min_{axis} - {axis})"
            if offset <= 0
            else f"least({offset}, max_{axis} - {axis})"
        )

    row_slots = {
        f"line_{i}": f"slot + {clamp_offset('iy', offset)} * {tiling.side}"
        for i, offset in offsets.items()
    }
    column_offsets = {
        f"column_{i}": clamp_offset("ix", offset) for i, offset in offsets.items()
    }
    sum_expr = " + ".join(
        term_fn(f"get(slots, {row} + {column})")
        for row, column in product(row_slots, column_offsets)
    )
    return derive(
        add_optimizer_barrier(derive(rows, **row_slots, **column_offsets), "own"),
        total=sum_expr,
    ).drop(*row_slots, *column_offsets)


@dataclass(frozen=True)
class Raster:
    """Elevation rasters stored as rows of ``iy``, ``ix`` and ``elev``, one raster per ``region_id``.

    A pixel's centre is at ``iy / pixels_per_degree`` north and ``ix / pixels_per_degree`` east. A
    *void* is a pixel without an elevation; an *absent* pixel has no row. Duplicate rows count once.
    Rasters are processed in patches, so a global raster is distributed as evenly as many small ones.
    ``pixels_per_degree`` is either a constant for all rasters or a lookup table keyed by ``region_id``.
    """

    pixels: DataFrame
    pixels_per_degree: float | DataFrame = 64

    def _with_fineness(self, rows: DataFrame, spread_by: str) -> DataFrame:
        if isinstance(self.pixels_per_degree, DataFrame):
            return join_lookup(
                rows, self.pixels_per_degree, ["region_id"], spread_by, "left"
            )
        return derive(rows, pixels_per_degree=number(self.pixels_per_degree))

    def _patches(self, tiling: Tiling) -> DataFrame:
        """Build patches with their raster's extent. In ``slots``, voids are NaN and absent pixels are null."""
        nan_filled_pixels = derive(
            self.pixels, elev="coalesce(double(elev), double('NaN'))"
        )
        patches = with_salt(
            tiling.dense(nan_filled_pixels, ["region_id"], "elev"), "patch_y, patch_x"
        )
        salted_pixels = with_salt(
            derive(self.pixels, **tiling.owner("iy", "ix")), "patch_y, patch_x"
        )
        # Patches are small but expensive to process, so their data size must not determine the task count.
        patches = patches.repartition(get_task_count(patches), "region_id", "salt")
        return patches.join(
            compute_salted_aggregates(
                salted_pixels, ["region_id"], **_EXTENT_AGGREGATES
            ),
            ["region_id", "salt"],
        )

    def _with_fields(
        self, rows: DataFrame, tiling: Tiling, fields: Sequence[str]
    ) -> DataFrame:
        """Compute ``fields`` for rows that contain a pixel's position and its patch."""
        offsets = {
            "own": 0,
            "west": -1,
            "east": 1,
            "south": -tiling.side,
            "north": tiling.side,
        }
        pixel_height = f"({number(METRES_PER_DEGREE)} / pixels_per_degree)"
        middle_lat = "(min_iy + max_iy) / (2 * pixels_per_degree)"
        rows = derive(
            rows,
            width=f"{pixel_height} * cos(radians({middle_lat}))",
            **{
                name: f"get(slots, slot + {offset})" for name, offset in offsets.items()
            },
        )
        rows = derive(
            rows,
            gx=_finite_difference_expr("west", "east", "width"),
            gy=_finite_difference_expr("south", "north", pixel_height),
        )
        rows = derive(
            rows,
            elev="own",
            slope=f"degrees(atan({length('gx', 'gy')}))",
            aspect=wind_direction("gx", "gy"),
        )
        if "tri" in fields:
            rows = _with_window_sum(
                rows,
                tiling,
                _FIELD_RADIUS["tri"],
                lambda elev: f"({elev} - own) * ({elev} - own)",
            )
            rows = derive(rows, tri="sqrt(total / 9)")
        if "tpi" in fields:
            rows = derive(
                _with_window_sum(rows, tiling, _FIELD_RADIUS["tpi"], str),
                tpi="own - total / 25",
            )
        return derive(rows, **{name: nan_to_null(name) for name in fields})

    def _pixel_rows(self, fields: Sequence[str]) -> DataFrame:
        radius = max(_FIELD_RADIUS[name] for name in fields)
        tiling = Tiling(_PATCH_BITS, before=radius, after=radius)
        owned_slots = (
            row * tiling.side + column
            for row, column in product(range(radius, radius + tiling.size), repeat=2)
        )
        patches = self._with_fineness(self._patches(tiling), "patch_y, patch_x")
        rows = derive(
            patches, slot=f"explode(array({', '.join(map(str, owned_slots))}))"
        )
        rows = derive(
            rows.filter("get(slots, slot) IS NOT NULL"),
            iy=f"{tiling.origin('patch_y')} + int(slot div {tiling.side})",
            ix=f"{tiling.origin('patch_x')} + slot % {tiling.side}",
        )
        return self._with_fields(rows, tiling, fields)

    def terrain(self, fields: Sequence[str] = TERRAIN_FIELDS) -> DataFrame:
        """Compute ``fields`` for every pixel. A field is null if a pixel it needs is void or absent.

        ``gx``, ``gy``: eastward and northward gradient, as rise per metre. The pixel width at the middle
        latitude is used for the whole raster. ``slope``: in degrees. ``aspect``: the downhill bearing.
        ``tri``: root mean square difference to the 3 by 3 window. ``tpi``: height above the 5 by 5 mean.
        """
        return self._pixel_rows(fields).select("region_id", "iy", "ix", *fields)

    def profile(self) -> DataFrame:
        """Summarise each raster's shape, void and absent pixel counts, elevation range and maximum slope."""
        shape = {
            f"n{axis}": f"bigint(max(i{axis})) - min(i{axis}) + 1" for axis in "yx"
        }
        by_region = self._pixel_rows(("elev", "slope")).groupBy("region_id")
        return by_region.agg(
            *aliased_columns(
                **shape, pixels="count(*)", voids="count_if(elev IS NULL)"
            ),
            *aliased_columns(absent=f"({shape['ny']}) * ({shape['nx']}) - count(*)"),
            *aliased_columns(
                min_elev="min(elev)",
                max_elev="max(elev)",
                mean_elev="avg(elev)",
                max_slope="max(slope)",
            ),
        )

    def sample(
        self, cells: DataFrame, fields: Sequence[str] = TERRAIN_FIELDS
    ) -> DataFrame:
        """Interpolate ``terrain`` bilinearly at distinct cells (``region_id``, ``lat``, ``lon``).

        A field is null unless all four pixels around the cell have a value for it. ``is_sea`` is true
        when all four are at elevation 0. Terrain is computed only for those pixels.
        """
        radius = max(_FIELD_RADIUS[name] for name in fields)
        tiling = Tiling(_PATCH_BITS, before=radius, after=radius + 1)
        y = "lat * pixels_per_degree"
        x = "lon * pixels_per_degree"
        located = derive(
            self._with_fineness(cells, "lat, lon"),
            iy=f"int(floor({y}))",
            ix=f"int(floor({x}))",
        )
        located = derive(
            located,
            northward=f"{y} - iy",
            eastward=f"{x} - ix",
            **tiling.owner("iy", "ix"),
        )
        join_keys = (*PATCH_KEY, "region_id")
        corners = join_crowded(
            checkpoint(located),
            self._patches(tiling),
            join_keys,
            CELLS_PER_PART,
            "left",
        )
        corners = derive(
            corners.selectExpr("*", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (up, across)"),
            iy="iy + up",
            ix="ix + across",
            slot=f"slot + up * {tiling.side} + across",
            weight="if(up = 1, northward, 1 - northward) * if(across = 1, eastward, 1 - eastward)",
        )
        bilinear_exprs = {
            name: f"if(count(own) + count({name}) = 8, sum(weight * {name}), NULL)"
            for name in fields
        }
        by_cell = self._with_fields(corners, tiling, fields).groupBy(*cells.columns)
        return by_cell.agg(
            *aliased_columns(**bilinear_exprs, is_sea="count_if(own = 0) = 4")
        )
