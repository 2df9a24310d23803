"""Common read queries against the published archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridgecast.operators import extracts, published, regions, summaries
from ridgecast.plans import places
from ridgecast.session import new_scratch_path, side_jobs
from ridgecast.sources.archive import Archive
from ridgecast.sources.cell_folders import repartition_by_cell_range, store_cells
from ridgecast.sources.folders import join_path
from ridgecast.sources.tables import Tables


def _get_region_cells(tables: Tables) -> DataFrame:
    return extracts.find_cells_in_boxes(tables["job_regions"], tables["hex_cells"])


def hottest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 warmest cells at the start of each run."""
    tables = Tables(spark, data_dir)
    return extracts.hottest_cells(tables["published_forecast"], tables["hex_cells"])


def strongest_shear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 20 wind shear values above 20 m/s, an indicator of severe weather."""
    tables = Tables(spark, data_dir)
    return extracts.strongest_shear(tables["published_forecast"], tables["hex_cells"])


def region_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract temperature, wind and pressure within each region's bounding box for all runs."""
    tables = Tables(spark, data_dir)
    measures = ("temperature_2m_c", "wind_speed_10m_ms", "pressure_msl_hpa")
    return extracts.get_region_rows(
        tables["published_forecast"], _get_region_cells(tables), measures
    )


def region_id_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive and terrain sorted by cell id, and count their rows in each region's id ranges."""
    tables = Tables(spark, data_dir)
    archive = Archive(spark, output or new_scratch_path(spark, "places"))
    terrain_path = join_path(archive.root, "terrain")
    with side_jobs(spark) as submit:
        submit(
            store_cells, repartition_by_cell_range(tables["cell_terrain"]), terrain_path
        )
        archive.replace(published.without_nan(tables["published_forecast"]))
    return places.count_rows_per_range(
        regions.find_region_cells(tables["job_regions"], tables["hex_cells"]),
        archive,
        terrain_path,
    )


def city_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of each model's latest forecast within each region's bounding box."""
    tables = Tables(spark, data_dir)
    return extracts.get_latest_region_forecast(
        tables["published_forecast"], _get_region_cells(tables)
    )


def point_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast series at each region's nearest cell, even if its box contains no cell centre."""
    tables = Tables(spark, data_dir)
    return extracts.point_forecast(
        tables["published_forecast"], tables["job_regions"], tables["hex_cells"]
    )


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, rain and wind over each region's bounding box by run and valid time."""
    tables = Tables(spark, data_dir)
    return summaries.region_summary(
        tables["published_forecast"], _get_region_cells(tables)
    )


def partition_slice(
    spark: SparkSession,
    data_dir: str,
    model: str = "Altovane_GA",
    res: int = 5,
    first_date: date = date(2026, 4, 5),
    last_date: date | None = None,
    hour: int | None = None,
    archive_root: str | None = None,
) -> DataFrame:
    """Read temperature, wind and rain from one model's partitions in the published table or ``archive_root``."""
    forecast_df = (
        Archive(spark, archive_root).read()
        if archive_root
        else Tables(spark, data_dir)["published_forecast"]
    )
    return extracts.select_partitions(
        forecast_df, model, res, first_date, last_date, hour
    )
