"""H3 cell id queries and cell generation for the globe and for requested bounding boxes."""

from pyspark.sql import DataFrame, SparkSession

from ridgecast.functions import aliased_columns
from ridgecast.operators import cells, regions
from ridgecast.plans import cell_tables
from ridgecast.schema import DEFAULT_RESOLUTION
from ridgecast.session import new_scratch_path
from ridgecast.sources.tables import Tables


def global_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all global cell ids at resolutions 0 to 5 and count how many are in the cell table."""
    global_ids_df = cell_tables.write_global_ids(
        spark, range(DEFAULT_RESOLUTION + 1), output or new_scratch_path(spark, "ids")
    )
    return cells.count_cell_coverage(
        global_ids_df, Tables(spark, data_dir)["hex_cells"]
    )


def bbox_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's target cells at each of its requested resolutions."""
    tables = Tables(spark, data_dir)
    return regions.find_region_cells(tables["job_regions"], tables["hex_cells"])


def cell_centres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the cell dimension table with the exact centre and area of each input cell id."""
    return cell_tables.build_cell_table(
        Tables(spark, data_dir)["hex_cells"], output or new_scratch_path(spark, "cells")
    )


def region_cell_cover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the exact cell table from region bounding boxes and return cell count and area per region and resolution."""
    regions_df = Tables(spark, data_dir)["job_regions"]
    cells_df = cell_tables.build_region_cells(
        regions_df, output or new_scratch_path(spark, "cells")
    )
    cells_by_level = regions.find_region_cells(regions_df, cells_df).groupBy(
        *regions.REGION_LEVEL_KEY
    )
    sizes_df = cells_by_level.agg(
        *aliased_columns(cells="count(*)", area_km2="sum(area_km2)")
    )
    requested_levels_df = regions.explode_resolutions(regions_df).select(
        *regions.REGION_LEVEL_KEY
    )
    return requested_levels_df.join(
        sizes_df, [*regions.REGION_LEVEL_KEY], "left"
    ).fillna(0, ["cells", "area_km2"])


def cell_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's ancestor at every coarser resolution, for re-keying data between resolutions."""
    return cells.explode_ancestors(Tables(spark, data_dir)["hex_cells"])


def cell_children(spark: SparkSession, data_dir: str, res: int = 7) -> DataFrame:
    """Explode resolution-5 cells into their descendants at ``res``, which defaults to city-district scale."""
    ancestors_df = Tables(spark, data_dir)["hex_cells"].filter(
        f"h3_res = {DEFAULT_RESOLUTION}"
    )
    ancestors_df = ancestors_df.selectExpr(
        "h3_index AS ancestor_index", "h3_index", "h3_res"
    )
    return cells.explode_descendants(ancestors_df, res - DEFAULT_RESOLUTION).drop(
        "h3_res"
    )


def cell_id_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the string cell ids of the legacy forecasts and convert them to integers and back."""
    return cells.validate_id_strings(Tables(spark, data_dir)["legacy_forecast"])
