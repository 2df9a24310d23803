"""Jobs that migrate the archive to the current schema and keep the serving table up to date."""

from pyspark.sql import DataFrame, SparkSession

from ridgecast.functions import derive
from ridgecast.functions.times import run_time
from ridgecast.operators import published
from ridgecast.plans.publish import Publication
from ridgecast.schema import MEASURES, FORECAST_KEY
from ridgecast.session import side_jobs
from ridgecast.sources.archive import Archive
from ridgecast.sources.reports import write_report
from ridgecast.sources.versioned import VersionedTable


def _write_with_rejects(
    df: DataFrame, legacy_df: DataFrame, archive: Archive
) -> Publication:
    with side_jobs(archive.spark) as submit:
        invalid_future = submit(
            write_report,
            published.get_invalid_legacy_rows(legacy_df),
            archive.root,
            "invalid_cell_ids",
        )
        archive.replace(df)
    return Publication(archive, invalid_future.result(), archive.read())


def upgrade_legacy(legacy_df: DataFrame, archive: Archive) -> Publication:
    """Migrate legacy rows to the current schema and write them, quarantining rows with an invalid cell id."""
    return _write_with_rejects(published.upgrade_legacy(legacy_df), legacy_df, archive)


def merge_archives(
    current_df: DataFrame, legacy_df: DataFrame, output_path: str
) -> Publication:
    """Merge current and legacy rows into one archive, recording each partition's source in ``origin``."""
    archive = Archive(current_df.sparkSession, output_path, labels={"origin": "string"})
    return _write_with_rejects(
        published.merge_current_and_legacy(current_df, legacy_df), legacy_df, archive
    )


class ServingTable:
    """The latest forecast for each model, cell and valid time.

    An upsert rewrites only the valid dates in its batch. Batches may be replayed or arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, period="date(valid_time)")

    def deliver(self, df: DataFrame) -> None:
        """Upsert published rows. An incoming row replaces the entire stored row if it comes from a later run."""
        df = derive(published.without_nan(df), init_time=run_time())
        df = df.select(
            "model", "h3_res", "h3_index", "valid_time", "init_time", *MEASURES
        )
        self._table.merge(
            df,
            lambda combined_df: published.get_latest_records(
                combined_df, FORECAST_KEY, "is_stored DESC"
            ),
        )

    def read(self) -> DataFrame:
        """Read the table as of the last successful upsert."""
        return self._table.read()
