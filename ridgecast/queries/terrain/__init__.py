"""Per-cell terrain queries: precomputed table lookup, raster sampling and source selection."""

from pyspark.sql import DataFrame, SparkSession

from ridgecast.operators import cell_terrain, regions
from ridgecast.operators.raster import Raster
from ridgecast.plans.terrain import RegionTerrain, precompute_cell_terrain
from ridgecast.schema import MAX_CELL_TERRAIN_RESOLUTION, TERRAIN_FIELDS
from ridgecast.session import checkpoint, new_scratch_path
from ridgecast.sources.tables import Tables


def _levels(tables: Tables) -> DataFrame:
    regions_df = tables["job_regions"]
    return regions.compute_terrain_coverage(
        regions_df,
        regions.get_cells_with_terrain(
            regions_df, tables["hex_cells"], tables["cell_terrain"]
        ),
    )


def terrain_join(
    spark: SparkSession, data_dir: str, terrain_dir: str | None = None
) -> DataFrame:
    """Join terrain to cells, defaulting to flat sea level. ``terrain_dir`` has one subdirectory per resolution."""
    tables = Tables(
        spark, data_dir, **({"cell_terrain": terrain_dir} if terrain_dir else {})
    )
    cells_df = (
        tables["hex_cells"]
        .filter(f"h3_res <= {MAX_CELL_TERRAIN_RESOLUTION}")
        .select("h3_index", "h3_res")
    )
    return cell_terrain.join_terrain(cells_df, tables["cell_terrain"])


def terrain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average cell terrain to the next coarser resolution."""
    return cell_terrain.aggregate_to_parents(Tables(spark, data_dir)["cell_terrain"])


def terrain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precomputed terrain coverage and the selected terrain source per region and resolution."""
    coverage_columns = (
        "cells",
        "matched",
        "filled",
        "min_elev",
        "max_elev",
        "max_slope",
        "terrain_source",
    )
    return _levels(Tables(spark, data_dir)).select(
        *regions.REGION_LEVEL_KEY, *coverage_columns
    )


def terrain_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's cells with precomputed terrain, falling back to the region's raster."""
    tables = Tables(spark, data_dir)
    terrain = RegionTerrain(tables)
    dem = Raster(regions.select_required_pixels(terrain.levels, tables["dem_pixels"]))
    return regions.with_terrain_fallback(terrain.cells, terrain.levels, dem).drop(
        "lat", "lon"
    )


def reference_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's mean elevation, used as the baseline for its terrain corrections."""
    tables = Tables(spark, data_dir)
    first_levels_df = checkpoint(_levels(tables).filter("position = 0"))
    return regions.compute_reference_elevations(
        first_levels_df,
        regions.select_required_pixels(first_levels_df, tables["dem_pixels"]),
    )


def raster_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each region's raster terrain at its cell centres."""
    tables = Tables(spark, data_dir)
    sampled_df = Raster(tables["dem_pixels"]).sample(
        regions.find_region_cells(tables["job_regions"], tables["hex_cells"])
    )
    return sampled_df.select("region_id", "h3_index", "h3_res", *TERRAIN_FIELDS)


def cell_terrain_precompute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Precompute the per-cell terrain table from all elevation tiles. This is a one-time setup job."""
    return precompute_cell_terrain(
        Tables(spark, data_dir), output or new_scratch_path(spark, "cell-terrain")
    )
