"""Compute the cells, terrain and reference elevation of requested regions.

A region can cover the whole globe, so no operator here processes an entire region in a single task.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from ridgecast.box import GLOBAL_LAT_SPAN, GLOBAL_LON_SPAN, Box
from ridgecast.functions import derive, aliased_columns
from ridgecast.functions.numeric import clamp, nan_to_null, number
from ridgecast.operators import cell_terrain, raster
from ridgecast.operators.skew import join_lookup
from ridgecast.operators.spatial import BOX_COLUMNS, IS_REVERSED, join_points_to_boxes
from ridgecast.schema import DEFAULT_RESOLUTION, TERRAIN_FIELDS

IS_GLOBAL = f"(max_lat - min_lat >= {GLOBAL_LAT_SPAN} AND max_lon - min_lon >= {GLOBAL_LON_SPAN})"
REGION_LEVEL_KEY = ("region_id", "h3_res")

# A region's raster extends slightly past its bounding box and has about 2000 pixels along its longer side.
RASTER_MARGIN_DEG = 0.05
RASTER_PIXELS_ACROSS = 2000
MIN_RASTER_STEP_DEG = 0.0003


def create_single_region(
    spark: SparkSession,
    box: Box,
    resolutions: Sequence[int],
    force_raster: bool = False,
    region_id: int = 0,
) -> DataFrame:
    """Create a single-row regions DataFrame from a bounding box."""
    return spark.range(region_id, region_id + 1, numPartitions=1).select(
        *aliased_columns(
            region_id="id",
            **{bound: number(value) for bound, value in asdict(box).items()},
        ),
        *aliased_columns(
            resolutions=f"array({', '.join(map(str, resolutions))})",
            force_raster=str(force_raster),
        ),
    )


def explode_resolutions(regions: DataFrame) -> DataFrame:
    """Return one row per region and distinct resolution, with its zero-based ``position`` in the list.

    A region with no resolutions gets the default. ``is_interpolated`` flags the finest resolution and resolution 0.
    """
    distinct_resolutions = "array_distinct(array_compact(resolutions))"
    regions = derive(
        regions,
        listed=f"if(size({distinct_resolutions}) > 0, {distinct_resolutions}, array({DEFAULT_RESOLUTION}))",
    )
    levels = regions.selectExpr("*", "posexplode(listed) AS (position, h3_res)")
    return derive(levels, is_interpolated="h3_res IN (0, array_max(listed))").drop(
        "listed"
    )


def get_level_boxes(regions: DataFrame) -> DataFrame:
    """Return the bounding box per region and resolution, expanded to the whole globe for global regions."""
    global_bounds = dict(zip(BOX_COLUMNS, ("-90D", "90D", "-180D", "180D")))
    bound_exprs = {
        bound: f"if({IS_GLOBAL}, {limit}, {bound})"
        for bound, limit in global_bounds.items()
    }
    return explode_resolutions(regions).select(
        *REGION_LEVEL_KEY, *aliased_columns(**bound_exprs)
    )


def find_region_cells(regions: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the cells whose centre lies in each region's bounding box, at its requested resolutions."""
    return join_points_to_boxes(
        cells, get_level_boxes(regions), also_on=["h3_res"]
    ).select("region_id", *cells.columns)


def compute_raster_step(box: Box) -> float:
    """Return the ``step_deg`` that ``plan_rasters`` computes for a bounding box."""
    longer_side = max(box.max_lat - box.min_lat, box.max_lon - box.min_lon)
    return max(longer_side / RASTER_PIXELS_ACROSS, MIN_RASTER_STEP_DEG)


def plan_rasters(regions: DataFrame) -> DataFrame:
    """Compute the padded bounding box, pixel step and dimensions of each region's elevation raster."""
    longer_side = "greatest(max_lat - min_lat, max_lon - min_lon)"
    margin = f"if({IS_GLOBAL}, 0D, {number(RASTER_MARGIN_DEG)})"
    plans = regions.filter(f"NOT {IS_REVERSED}").select(
        "region_id",
        *aliased_columns(
            is_global=IS_GLOBAL,
            south=clamp(f"min_lat - {margin}", -90, 90),
            north=clamp(f"max_lat + {margin}", -90, 90),
            west=clamp(f"min_lon - {margin}", -180, 180),
            east=clamp(f"max_lon + {margin}", -180, 180),
            step_deg=f"greatest({longer_side} / {RASTER_PIXELS_ACROSS}, {number(MIN_RASTER_STEP_DEG)})",
        ),
    )
    spans = {"ny": "north - south", "nx": "east - west"}
    plans = derive(
        plans,
        **{
            name: f"int(ceil(({span}) / step_deg - 1e-6))"
            for name, span in spans.items()
        },
    )
    return derive(plans, pixels="bigint(ny) * nx")


def get_raster_boxes(regions: DataFrame, padding_deg: float = 0.0) -> DataFrame:
    """Return the ``plan_rasters`` bounds as ``BOX_COLUMNS``, extended by ``padding_deg`` on each side."""
    signs = {"south": "-", "north": "+", "west": "-", "east": "+"}
    bound_exprs = [
        f"{side} {sign} {number(padding_deg)} AS {bound}"
        for (side, sign), bound in zip(signs.items(), BOX_COLUMNS)
    ]
    return plan_rasters(regions).selectExpr("region_id", *bound_exprs)


def get_cells_with_terrain(
    regions: DataFrame, cells: DataFrame, terrain: DataFrame
) -> DataFrame:
    """Join each region's cells to their precomputed terrain."""
    return cell_terrain.join_terrain(find_region_cells(regions, cells), terrain)


def compute_terrain_coverage(regions: DataFrame, region_cells: DataFrame) -> DataFrame:
    """Measure precomputed terrain coverage and choose the terrain source per region and resolution.

    An entire resolution falls back to the raster when ``force_raster`` is set or none of its cells match.
    """
    level_stats = region_cells.groupBy(*REGION_LEVEL_KEY).agg(
        *aliased_columns(
            cells="count(*)", matched="count_if(matched)", mean_elev="avg(elev)"
        ),
        *aliased_columns(
            min_elev="min(elev)", max_elev="max(elev)", max_slope="max(slope)"
        ),
    )
    levels = explode_resolutions(regions).selectExpr(
        *REGION_LEVEL_KEY,
        "position",
        "is_interpolated",
        "force_raster",
        f"{IS_REVERSED} AS is_reversed",
    )
    levels = levels.join(level_stats, [*REGION_LEVEL_KEY], "left").fillna(
        0, ["cells", "matched"]
    )
    source_expr = "if(force_raster OR matched = 0, 'raster', 'cells')"
    return derive(levels, filled="cells - matched", terrain_source=source_expr).drop(
        "force_raster"
    )


def select_required_pixels(levels: DataFrame, pixels: DataFrame) -> DataFrame:
    """Keep only the pixels of regions that use the raster at some level, to avoid shuffling the rest."""
    raster_regions = (
        levels.filter("terrain_source = 'raster'").select("region_id").distinct()
    )
    return join_lookup(
        pixels,
        raster_regions,
        ["region_id"],
        spread_by="shiftright(iy, 4), shiftright(ix, 4)",
    )


def with_terrain_fallback(
    region_cells: DataFrame,
    levels: DataFrame,
    dem: raster.Raster,
    fields: Sequence[str] = TERRAIN_FIELDS,
) -> DataFrame:
    """Return the cells of ``levels`` (``compute_terrain_coverage`` rows) with terrain from each level's source."""
    level_columns = [
        name for name in ("terrain_source", "z_ref") if name in levels.columns
    ]
    level_cells = join_lookup(
        region_cells,
        levels.select(*REGION_LEVEL_KEY, *level_columns),
        REGION_LEVEL_KEY,
        spread_by="h3_index",
    )
    cell_columns = ("region_id", "h3_index", "h3_res", "lat", "lon", *level_columns)
    sampled = dem.sample(
        level_cells.filter("terrain_source = 'raster'").select(*cell_columns), fields
    )
    precomputed = level_cells.filter("terrain_source = 'cells'").select(
        *cell_columns, *fields
    )
    return precomputed.unionByName(sampled.select(*cell_columns, *fields))


def compute_reference_elevations(levels: DataFrame, pixels: DataFrame) -> DataFrame:
    """Compute each region's mean elevation from the terrain source of its first listed resolution."""
    pixels_by_region = pixels.dropDuplicates(["region_id", "iy", "ix"]).groupBy(
        "region_id"
    )
    elev_expr = nan_to_null("elev")
    raster_stats = pixels_by_region.agg(
        *aliased_columns(pixels=f"count({elev_expr})", raster_mean=f"avg({elev_expr})")
    )
    return (
        levels.filter("position = 0")
        .join(raster_stats, "region_id", "left")
        .selectExpr(
            *REGION_LEVEL_KEY,
            "terrain_source",
            "if(terrain_source = 'cells', cells, coalesce(pixels, 0L)) AS samples",
            "if(terrain_source = 'cells', mean_elev, raster_mean) AS z_ref",
        )
    )


def targets(
    region_cells: DataFrame, levels: DataFrame, dem: raster.Raster
) -> DataFrame:
    """Return each region's interpolation target cells, with that region's terrain and reference elevation."""
    reference_elevations = compute_reference_elevations(levels, dem.pixels).select(
        "region_id", "z_ref"
    )
    interpolated_levels = levels.filter("is_interpolated").join(
        reference_elevations, "region_id"
    )
    cells = with_terrain_fallback(
        region_cells, interpolated_levels, dem, ("elev", "slope", "aspect")
    )
    return cells.select("region_id", *cell_terrain.TARGET_COLUMNS)


def find_empty_regions(levels: DataFrame) -> DataFrame:
    """Return the regions that have no cells to interpolate, with the reason."""
    by_region = levels.filter("is_interpolated").groupBy("region_id", "is_reversed")
    empty_regions = by_region.agg(*aliased_columns(cells="sum(cells)")).filter(
        "cells = 0"
    )
    return empty_regions.selectExpr(
        "region_id", "if(is_reversed, 'reversed_box', 'no_cells') AS reason"
    )
