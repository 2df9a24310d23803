"""Aggregate, prune and join precomputed per-cell terrain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridgecast.functions import cell_ids, derive, aliased_columns
from ridgecast.functions.angles import wind_direction, length
from ridgecast.functions.numeric import as_double
from ridgecast.operators.id_ranges import build_pushdown_filter
from ridgecast.schema import (
    DEFAULT_RESOLUTION,
    MAX_CELL_TERRAIN_RESOLUTION,
    TERRAIN_FIELDS,
)

TARGET_COLUMNS = (
    "h3_res",
    "h3_index",
    "lat",
    "lon",
    "elev",
    "slope",
    "aspect",
    "z_ref",
)

# Below this resultant length, the aspect unit vectors cancel out and the circular mean is undefined.
_MIN_RESULTANT_LENGTH = 1e-6


def _select_terrain_fields(terrain: DataFrame) -> DataFrame:
    fields = aliased_columns(**{name: as_double(name) for name in TERRAIN_FIELDS})
    return terrain.filter("h3_res >= 1").select("h3_res", "h3_index", *fields)


def aggregate_to_parents(terrain: DataFrame) -> DataFrame:
    """Compute the arithmetic mean of each field and the circular mean of the aspect per parent cell."""
    children = derive(
        _select_terrain_fields(terrain),
        h3_index=cell_ids.ancestor("h3_index", "h3_res - 1"),
        h3_res="h3_res - 1",
    )
    parents = children.groupBy("h3_res", "h3_index").agg(
        *aliased_columns(
            children="count(*)", **{name: f"avg({name})" for name in TERRAIN_FIELDS}
        ),
        *aliased_columns(
            east="sum(sin(radians(aspect)))", north="sum(cos(radians(aspect)))"
        ),
    )
    bearing = f"if({length('east', 'north')} >= {_MIN_RESULTANT_LENGTH}, {wind_direction('-east', '-north')}, NULL)"
    return derive(parents, aspect_circular=bearing).drop("east", "north")


def prune_to_cells(terrain: DataFrame, cells: DataFrame) -> DataFrame:
    """Prune row groups to those ``join_terrain`` needs for ``cells``. The result may include extra rows."""
    stored_res = "greatest(h3_res, 1)"
    first_index, last_index = (
        cell_ids.descendant("h3_index", stored_res, f"if(h3_res = 0, {child}, 0)", 1)
        for child in (0, 6)
    )
    return terrain.filter(
        build_pushdown_filter(
            cells.select(
                *aliased_columns(first_index=first_index, last_index=last_index)
            )
        )
    )


def join_terrain(cells: DataFrame, terrain: DataFrame) -> DataFrame:
    """Left-join terrain onto cells and set ``matched`` where an elevation was found.

    The table omits sea cells, so missing values default to 0. Resolution 0 is not stored and is
    averaged from resolution 1. Cells finer than the table's maximum resolution get nulls.
    """
    res0_terrain = aggregate_to_parents(terrain.filter("h3_res = 1")).selectExpr(
        "0 AS h3_res", "h3_index", *TERRAIN_FIELDS
    )
    terrain_lookup = (
        _select_terrain_fields(terrain)
        .filter(f"h3_res <= {MAX_CELL_TERRAIN_RESOLUTION}")
        .unionByName(res0_terrain)
    )
    fill_value = f"if(h3_res <= {MAX_CELL_TERRAIN_RESOLUTION}, 0D, NULL)"
    return derive(
        cells.join(terrain_lookup, ["h3_index", "h3_res"], "left"),
        matched="elev IS NOT NULL",
        **{name: f"coalesce({name}, {fill_value})" for name in TERRAIN_FIELDS},
    )


def interpolated_resolutions(resolutions: Sequence[int]) -> list[int]:
    """Return the resolutions to interpolate: the finest, plus 0 if listed. The rest come from the roll-up."""
    return sorted({max(resolutions)} | ({0} & set(resolutions)))


def targets(
    cells: DataFrame,
    terrain: DataFrame,
    resolutions: Sequence[int] = (DEFAULT_RESOLUTION,),
) -> DataFrame:
    """Build the downscaling target cells for one job.

    ``z_ref`` is the mean elevation at the first listed resolution, including sea cells, or 0 if there are no cells.
    """
    joined = join_terrain(cells, terrain)
    z_ref = (
        joined.filter(f"h3_res = {resolutions[0]}")
        .selectExpr("coalesce(avg(elev), 0D)")
        .scalar()
    )
    target_cells = joined.filter(
        f"h3_res IN ({', '.join(map(str, interpolated_resolutions(resolutions)))})"
    )
    return target_cells.withColumn("z_ref", z_ref).select(*TARGET_COLUMNS)
