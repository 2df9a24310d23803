"""Elevation raster queries: extent planning, tile mosaicking and terrain derivatives."""

from pyspark.sql import DataFrame, SparkSession

from ridgecast.operators import mosaic, regions
from ridgecast.operators.raster import Raster
from ridgecast.operators.void_fill import fill_voids
from ridgecast.plans.terrain import build_rasters
from ridgecast.session import new_scratch_path
from ridgecast.sources.folders import join_path
from ridgecast.sources.tables import Tables
from ridgecast.sources.tile_index import TileTableIndex, store_tiles


def _read_rasters(spark: SparkSession, data_dir: str) -> Raster:
    return Raster(Tables(spark, data_dir)["dem_pixels"])


def dem_lattice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the padded bounding box, pixel spacing and dimensions of each region's raster."""
    return regions.plan_rasters(Tables(spark, data_dir)["job_regions"])


def tile_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the elevation tiles required by each region."""
    tables = Tables(spark, data_dir)
    return mosaic.join_region_tiles(tables["job_regions"], tables["dem_tiles"])


def dem_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mosaic all tiles onto a common grid, falling back to the backup provider where the primary has no data."""
    return mosaic.build_mosaic(Tables(spark, data_dir)["dem_tiles"])


def indexed_region_mosaics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tiles by location, index their footprints, and mosaic each region from only the required files."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "tiles")
    store_tiles(tables["dem_tiles"], tiles_path := join_path(output, "tiles"))
    index = TileTableIndex(spark, tiles_path, join_path(output, "index"))
    index.refresh()
    return mosaic.build_region_pixels(
        tables["job_regions"], index.tiles(tables["job_regions"])
    )


def raster_terrain_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write each region's raster with all five terrain fields."""
    return build_rasters(
        Tables(spark, data_dir), output or new_scratch_path(spark, "rasters")
    ).rasters


def terrain_slope_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient, slope and aspect (downhill bearing) of each pixel."""
    return _read_rasters(spark, data_dir).terrain(("gx", "gy", "slope", "aspect"))


def terrain_tri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the terrain ruggedness index (TRI) of each pixel."""
    return _read_rasters(spark, data_dir).terrain(("tri",))


def terrain_tpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topographic position index (TPI) of each pixel: positive on ridges, negative in valleys."""
    return _read_rasters(spark, data_dir).terrain(("tpi",))


def raster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dimensions, voids, elevation range and maximum slope of each raster."""
    return _read_rasters(spark, data_dir).profile()


def dem_void_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill raster voids so that missing elevations do not propagate into the forecasts."""
    return fill_voids(Tables(spark, data_dir)["dem_pixels"])
