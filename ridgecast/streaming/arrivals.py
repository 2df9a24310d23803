"""Detect new source files, logging each object key once and tracking the latest key per model."""

from pyspark.sql import DataFrame, SparkSession

from ridgecast.functions import derive, aliased_columns
from ridgecast.operators import runs
from ridgecast.schema import RUN_KEY
from ridgecast.session import checkpoint, create_empty_df, observe_metrics
from ridgecast.sources.folders import (
    glob_any_of,
    join_path,
    find_last_match,
    escape_glob,
)
from ridgecast.sources.partitioned import DISTINCT_DAYS_EXPR, PARQUET_OPTIONS
from ridgecast.sources.tables import Tables
from ridgecast.sources.versioned import VersionedTable
from ridgecast.streaming import run_foreach_batch

_LOG_SCHEMA = (
    "model string, init_time timestamp_ntz, object_key string, batch bigint, date date"
)
_STATE_SCHEMA = "model string, new_files bigint, last_key string, last_init_time timestamp_ntz, last_modified timestamp_ntz"


def _aggregate_by_model(rows: DataFrame) -> DataFrame:
    return rows.groupBy("model").agg(
        *aliased_columns(new_files="sum(new_files)", last_key="max(last_key)"),
        *aliased_columns(
            last_init_time="max_by(last_init_time, last_key)",
            last_modified="max(last_modified)",
        ),
    )


class ArrivalDetector:
    """Streams the source listing. A key counts as new the first time it appears, regardless of its run's age."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._output = join_path(output, "arrivals")
        self._log = join_path(self._output, "trigger_log")
        self._state = VersionedTable(spark, join_path(self._output, "last_seen"))

    def trigger_log(self, date_glob: str = "*") -> DataFrame:
        """Return one row per key whose run date matches ``date_glob``, with the batch it first appeared in."""
        path_glob = f"{escape_glob(self._log)}/date={date_glob}"
        if find_last_match(self._spark, path_glob) is None:
            return create_empty_df(self._spark, _LOG_SCHEMA).drop("date")
        return (
            self._spark.read.schema(_LOG_SCHEMA)
            .option("basePath", self._log)
            .parquet(path_glob)
            .drop("date")
        )

    def last_seen(self) -> DataFrame:
        """Return the new key count, maximum key and latest upload time for each model."""
        return self._state.read(_STATE_SCHEMA)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of source files, reading only the log partitions of its run dates. Safe to replay."""
        keys_df = batch_df.groupBy(*RUN_KEY, "object_key").agg(
            *aliased_columns(last_modified="max(modified)")
        )
        keys_df, observation = observe_metrics(
            derive(keys_df, date="date(init_time)"), days=DISTINCT_DAYS_EXPR
        )
        keys_df = checkpoint(keys_df)
        logged_df = self.trigger_log(
            glob_any_of(observation.get["days"].split())
        ).select("object_key", "batch")
        keys_df = checkpoint(keys_df.join(logged_df, "object_key", "left"))
        new_keys_df = derive(
            keys_df.filter("batch IS NULL").drop("last_modified"), batch=f"{batch_id}L"
        )
        new_keys_df.hint("rebalance", "date").write.options(**PARQUET_OPTIONS).parquet(
            self._log, "append", ["date"]
        )
        is_new_expr = f"bigint(batch IS NULL OR batch = {batch_id})"
        state_columns = aliased_columns(
            new_files=is_new_expr, last_key="object_key", last_init_time="init_time"
        )
        self._state.merge(
            keys_df.select("model", *state_columns, "last_modified"),
            _aggregate_by_model,
            batch_id,
        )

    def run(self, tables: Tables, trigger_interval: str | None = None) -> None:
        """Process the available source listing, or keep polling it at ``trigger_interval``."""
        files_df = runs.source_files(
            tables.stream("source_listing"), tables["forecast_models"]
        )
        run_foreach_batch(files_df, self._output, self.absorb, trigger_interval)
