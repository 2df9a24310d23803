"""Build the H3 cell tables that forecasts are downscaled onto."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ridgecast.functions import cell_ids, aliased_columns
from ridgecast.operators import cells, cover
from ridgecast.sources.cell_folders import repartition_by_cell_range, store_cells


def write_global_ids(
    spark: SparkSession, resolutions: Iterable[int], output_path: str
) -> DataFrame:
    """Write all H3 cell ids at the given resolutions. Ids are generated in sorted order, so no shuffle is needed."""
    return store_cells(cells.generate_all_cells(spark, resolutions), output_path)


def build_cell_table(ids_df: DataFrame, output_path: str) -> DataFrame:
    """Write the exact centre and area of already distinct ``h3_index`` values. The result can be used as ``hex_cells``."""
    valid_df = ids_df.filter(cell_ids.is_valid_cell("h3_index")).select(
        "h3_index", *aliased_columns(h3_res=cell_ids.resolution("h3_index"))
    )
    return store_cells(
        cover.with_areas(cover.with_centres(repartition_by_cell_range(valid_df))),
        output_path,
    )


def build_region_cells(regions_df: DataFrame, output_path: str) -> DataFrame:
    """Write a table of the H3 cells that cover the given regions at their requested resolutions."""
    return build_cell_table(
        cover.cover_boxes(regions_df).select("h3_index").distinct(), output_path
    )
