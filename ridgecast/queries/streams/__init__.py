"""Streaming jobs that process all available data, then stop. Reuse ``output`` to resume from the checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from ridgecast.session import new_scratch_path
from ridgecast.sources.archive import Archive
from ridgecast.sources.tables import Tables
from ridgecast.streaming.arrivals import ArrivalDetector
from ridgecast.streaming.grid_landing import GridLanding
from ridgecast.streaming.publisher import RunPublisher
from ridgecast.streaming.run_status import RunStatus
from ridgecast.streaming.shear_alerts import ShearAlerts


def stream_new_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each forecast file as it appears in the source listing and return the published dataset."""
    archive = Archive(spark, output or new_scratch_path(spark, "archive"))
    RunPublisher(Tables(spark, data_dir), archive).run()
    return archive.read()


def stream_last_seen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log each new source key once and return the latest key for each model."""
    detector = ArrivalDetector(spark, output or new_scratch_path(spark, "stream"))
    detector.run(Tables(spark, data_dir))
    return detector.last_seen()


def stream_gap_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the source and output listings and return the status of each run."""
    status = RunStatus(spark, output or new_scratch_path(spark, "stream"))
    status.run(Tables(spark, data_dir))
    return status.read()


def stream_grid_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest grid rows exactly once and return the ingestion progress of each forecast step."""
    landing = GridLanding(spark, output or new_scratch_path(spark, "stream"))
    landing.run(Tables(spark, data_dir))
    return landing.progress()


def stream_shear_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the published forecasts and return severe wind shear alerts per region and run."""
    alerts = ShearAlerts(spark, output or new_scratch_path(spark, "stream"))
    alerts.run(Tables(spark, data_dir))
    return alerts.read()
