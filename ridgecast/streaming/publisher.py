"""Publish every forecast file as it appears in the source listing."""

from pyspark.sql import DataFrame

from ridgecast.functions import aliased_columns
from ridgecast.functions.times import run_time
from ridgecast.operators import runs
from ridgecast.operators.downscale import with_run_partition_columns
from ridgecast.operators.skew import broadcast_if_small
from ridgecast.plans.publish import publish_chunks
from ridgecast.plans.request import Request
from ridgecast.schema import PARTITION_COLUMNS, PUBLISHED_RUN_KEY, RUN_KEY
from ridgecast.session import checkpoint
from ridgecast.sources.archive import Archive
from ridgecast.sources.folders import join_path
from ridgecast.sources.tables import Tables
from ridgecast.sources.versioned import VersionedTable
from ridgecast.streaming import run_foreach_batch

_LEDGER_SCHEMA = (
    "model string, init_time timestamp_ntz, object_key string, has_rows boolean"
)


def _get_latest_entry_per_run(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*RUN_KEY).agg(
        *aliased_columns(
            object_key="max(object_key)", has_rows="max_by(has_rows, object_key)"
        )
    )


class RunPublisher:
    """Streams the source listing and publishes its runs to an archive.

    A ledger records each run's source file, which only a file with a greater object key can supersede. The
    ledger is committed last, so an interrupted publish is retried and overwrites its own partitions.
    Any of the run's partitions for which the superseding file produces no rows are retired.
    """

    def __init__(self, tables: Tables, archive: Archive, request: Request = Request()):
        self._tables = tables
        self._archive = archive
        self._request = request
        self._output = join_path(archive.root, "publisher")
        self._ledger = VersionedTable(
            tables.spark, self._output, period="year(init_time)"
        )

    def ledger(self) -> DataFrame:
        """Return each run's source file and whether it produced any rows."""
        return self._ledger.read(_LEDGER_SCHEMA)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish the files in a micro-batch that have chunks and supersede their run's current source file."""
        ledger_df = self.ledger().selectExpr(*RUN_KEY, "object_key AS current_key")
        joined_df = (
            batch_df.select(*RUN_KEY, "object_key")
            .distinct()
            .join(ledger_df, [*RUN_KEY], "left")
        )
        candidates_df = joined_df.filter(
            "current_key IS NULL OR object_key > current_key"
        )
        chunks_df = self._tables.chunks(
            lambda df: df.join(
                broadcast_if_small(candidates_df), "object_key", "left_semi"
            )
        )
        decoded_df = candidates_df.join(
            chunks_df.select("object_key").distinct(), "object_key", "left_semi"
        )
        pending_df = checkpoint(
            decoded_df.groupBy(*RUN_KEY).agg(
                *aliased_columns(object_key="max(object_key)")
            )
        )
        if pending_df.isEmpty():
            return
        published_df = publish_chunks(
            chunks_df, pending_df, self._tables, self._archive, self._request
        )
        existing_df = self._archive.listing(
            with_run_partition_columns(pending_df).select(*PUBLISHED_RUN_KEY)
        )
        self._archive.retire(
            existing_df.select(*PARTITION_COLUMNS).subtract(published_df)
        )
        published_df = published_df.select(
            "model", *aliased_columns(init_time=run_time(), has_rows="true")
        ).distinct()
        self._ledger.merge(
            pending_df.join(published_df, [*RUN_KEY], "left").fillna(False),
            _get_latest_entry_per_run,
            batch_id,
        )

    def run(self, trigger_interval: str | None = None) -> None:
        """Process the available source listing, or keep polling it at ``trigger_interval``."""
        files_df = runs.source_files(
            self._tables.stream("source_listing"), self._tables["forecast_models"]
        )
        run_foreach_batch(files_df, self._output, self.absorb, trigger_interval)
