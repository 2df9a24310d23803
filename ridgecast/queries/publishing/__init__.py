"""Jobs that write the published dataset and roll it up to coarser resolutions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridgecast.operators import cover, mosaic, published, regions
from ridgecast.operators.skew import join_lookup
from ridgecast.plans import maintenance
from ridgecast.plans import rollup as rollup_job
from ridgecast.plans.request import Request
from ridgecast.queries import AS_OF
from ridgecast.schema import MEASURES, PUBLISHED_RESOLUTIONS, ROW_KEY
from ridgecast.session import new_scratch_path, side_jobs
from ridgecast.sources.archive import Archive
from ridgecast.sources.tables import Tables


def _archive(spark: SparkSession, output: str | None, prefix: str = "") -> Archive:
    return Archive(spark, output or new_scratch_path(spark, "archive"), prefix)


def _read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["published_forecast"]


def _write_archive_copy(
    spark: SparkSession, data_dir: str, output: str | None, prefix: str = ""
) -> Archive:
    archive = _archive(spark, output, prefix)
    archive.replace(published.without_nan(_read_published(spark, data_dir)))
    return archive


def rollup_cascade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up each published run from its finest resolution to resolution 1 and write each level."""
    return rollup_job.roll_up(
        _read_published(spark, data_dir), _archive(spark, output)
    ).written


def resume_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive, roll up one level, then simulate a restart and resume the rollup to completion."""
    archive = _write_archive_copy(spark, data_dir, output)
    rollup_job.advance_rollup(archive, levels=1)
    reopened_archive = Archive(spark, archive.root)
    rollup_job.advance_rollup(reopened_archive)
    return reopened_archive.read()


def forecast_sink(
    spark: SparkSession, data_dir: str, output: str | None = None, prefix: str = ""
) -> DataFrame:
    """Write the published rows as a partitioned dataset and summarise each partition from its files."""
    return _write_archive_copy(spark, data_dir, output, prefix).describe()


def forecast_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each model with only its available measures and read the mixed-schema dataset back as one table."""
    published_df = published.without_nan(_read_published(spark, data_dir))
    archive = _archive(spark, output)
    archive.replace(published_df, published.infer_layouts(published_df))
    scanned_df = join_lookup(
        archive.read(), archive.stored_measures(), ["model"], spread_by="h3_index"
    )
    return scanned_df.select(*ROW_KEY, *MEASURES, "stored_measures")


def legacy_upgrade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate legacy forecasts to the current schema, with integer cell ids and rounded measures."""
    legacy_df = Tables(spark, data_dir)["legacy_forecast"]
    return maintenance.upgrade_legacy(legacy_df, _archive(spark, output)).archive.read()


def archive_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge current and legacy forecasts into one archive, keeping the current partition when both exist."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "merged")
    return maintenance.merge_archives(
        tables["published_forecast"], tables["legacy_forecast"], output
    ).archive.read()


def latest_forecast_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the midnight runs into the serving table, then the remaining runs, some of which are out of order."""
    published_df = _read_published(spark, data_dir)
    serving_table = maintenance.ServingTable(
        spark, output or new_scratch_path(spark, "serving")
    )
    serving_table.deliver(published_df.filter("run_hour = 0"))
    serving_table.deliver(published_df.filter("run_hour <> 0"))
    return serving_table.read()
