"""Jobs that build region rasters and the per-cell terrain table, and select which of the two to use."""

import logging
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from ridgecast.functions import derive
from ridgecast.operators import cell_terrain, mosaic, regions
from ridgecast.operators.raster import Raster
from ridgecast.operators.spatial import BOX_COLUMNS, IS_REVERSED
from ridgecast.schema import MAX_CELL_TERRAIN_RESOLUTION, TERRAIN_FIELDS
from ridgecast.session import checkpoint, create_empty_df, side_jobs
from ridgecast.sources.cell_folders import repartition_by_cell_range, store_cells
from ridgecast.sources.folders import join_path
from ridgecast.sources.rasters import RasterStore
from ridgecast.sources.reports import write_report
from ridgecast.sources.tables import SCHEMAS, Tables

log = logging.getLogger(__name__)


class RegionTerrain:
    """Each region's ``cells`` joined to their precomputed terrain, and the terrain coverage of its ``levels``.

    If the terrain table is unreadable, the join is retried with an empty table, so every level falls back
    to the raster. Errors unrelated to that table recur on the retry and are raised.
    """

    def __init__(self, tables: Tables):
        regions_df = tables["job_regions"]
        cells_df = checkpoint(
            regions.find_region_cells(regions_df, tables["hex_cells"])
        )
        try:
            self.cells = checkpoint(
                cell_terrain.join_terrain(
                    cells_df,
                    cell_terrain.prune_to_cells(tables["cell_terrain"], cells_df),
                )
            )
        except (PySparkException, Py4JJavaError) as error:
            empty_terrain_df = create_empty_df(tables.spark, SCHEMAS["cell_terrain"])
            self.cells = checkpoint(
                cell_terrain.join_terrain(cells_df, empty_terrain_df)
            )
            log.warning(
                "The cell terrain cannot be read, so rasters are used: %s",
                str(error).split("\n")[0],
            )
        self.levels = checkpoint(
            regions.compute_terrain_coverage(regions_df, self.cells)
        )


class RasterBuildResult(NamedTuple):
    """The stored rasters, and the reports of malformed tiles and regions without tile coverage."""

    rasters: DataFrame
    broken_tiles: DataFrame
    uncovered_regions: DataFrame


def build_rasters(
    tables: Tables,
    output_path: str,
    points_per_degree: float = mosaic.POINTS_PER_DEGREE,
) -> RasterBuildResult:
    """Mosaic each region's raster, derive its terrain fields and write it to the ``RasterStore`` at ``<output_path>/rasters``."""
    tiles_df = tables.tiles(regions_df := tables["job_regions"])
    with side_jobs(tables.spark) as submit:
        malformed_tiles = tiles_df.filter(f"NOT {mosaic.HAS_VALID_SIZE}").select(
            "tile_id", "provider", *BOX_COLUMNS
        )
        malformed_tiles = submit(
            write_report, malformed_tiles, output_path, "broken_tiles"
        )
        pixels_df = checkpoint(
            mosaic.build_region_pixels(regions_df, tiles_df, points_per_degree)
        )
        valid_regions_df = regions_df.filter(f"NOT {IS_REVERSED}").select(
            "region_id", *BOX_COLUMNS
        )
        uncovered_regions = valid_regions_df.join(
            pixels_df.select("region_id").distinct(), "region_id", "left_anti"
        )
        uncovered_regions = submit(
            write_report, uncovered_regions, output_path, "uncovered_regions"
        )
        store = RasterStore(tables.spark, join_path(output_path, "rasters"))
        rasters_df = store.replace(
            regions_df,
            Raster(pixels_df, points_per_degree).terrain(),
            points_per_degree,
        )
    return RasterBuildResult(
        rasters_df, malformed_tiles.result(), uncovered_regions.result()
    )


def precompute_cell_terrain(
    tables: Tables,
    output_path: str,
    points_per_degree: float = mosaic.POINTS_PER_DEGREE,
) -> DataFrame:
    """Build the per-cell terrain table from all tiles, partitioned by resolution. Sea cells are excluded."""
    mosaic_df = derive(
        checkpoint(
            mosaic.build_mosaic(tables.tiles(), points_per_degree).drop("tile_id")
        ),
        region_id="0",
    )
    cells_df = derive(
        tables["hex_cells"].filter(
            f"h3_res BETWEEN 1 AND {MAX_CELL_TERRAIN_RESOLUTION}"
        ),
        region_id="0",
    )
    land_df = (
        Raster(mosaic_df, points_per_degree)
        .sample(cells_df)
        .filter("elev IS NOT NULL AND NOT is_sea")
    )
    terrain_df = land_df.selectExpr(
        "h3_index", "h3_res", *(f"float({name}) AS {name}" for name in TERRAIN_FIELDS)
    )
    return store_cells(repartition_by_cell_range(terrain_df), output_path)
