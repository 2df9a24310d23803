"""Versioned tables that support merges and stay readable if a merge fails."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridgecast.functions import derive
from ridgecast.session import create_empty_df
from ridgecast.sources.documents import load_document, save_document
from ridgecast.sources.folders import join_path, list_directory
from ridgecast.sources.partitioned import PARQUET_OPTIONS


class VersionedTable:
    """A copy-on-write Parquet table whose files are never modified or deleted.

    Each write goes to a new directory and is then committed by saving a small manifest. The SQL expression
    ``period`` partitions the table, for example by day or month. A merge rewrites only the partitions that receive
    rows, and the manifest keeps referencing older directories for the rest. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, period: str | None = None):
        self.spark = spark
        self.path = path
        self._period = period
        self._manifests = join_path(path, "manifests")

    def _read(self, manifest: dict, periods: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            join_path(self.path, manifest["periods"][period], period)
            for period in periods
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _touched(self, manifest: dict, updates_df: DataFrame) -> list[str]:
        existing_periods = list(manifest.get("periods", {}))
        if not existing_periods or self._period is None:
            return existing_periods
        incoming_periods = (
            updates_df.selectExpr(f"concat('period=', {self._period})")
            .distinct()
            .collect()
        )
        return sorted(
            {period for (period,) in incoming_periods}.intersection(existing_periods)
        )

    def _commit(
        self, manifest: dict, df: DataFrame, batch_id: int | None = None
    ) -> None:
        version_dir = f"data/{manifest['version'] + 1:010d}-{uuid.uuid4().hex[:8]}"
        path = join_path(self.path, version_dir)
        rebalanced_df = derive(df, period=self._period or "'all'").hint(
            "rebalance", F.col("period")
        )
        rebalanced_df.write.options(**PARQUET_OPTIONS).parquet(
            path, partitionBy="period"
        )
        written_periods = {
            name: version_dir
            for name in list_directory(self.spark, path)
            if name.startswith("period=")
        }
        periods = manifest.get("periods", {}) | written_periods
        new_manifest = {
            "delivery": batch_id,
            "schema": df.schema.jsonValue(),
            "periods": periods,
        }
        save_document(
            self.spark, self._manifests, new_manifest, after=manifest["version"]
        )

    def read(self, schema_if_new: str | StructType | None = None) -> DataFrame:
        """Read the current version. Before the first commit, return an empty DataFrame if given a schema, or raise."""
        manifest = load_document(self.spark, self._manifests)
        if manifest["version"]:
            return self._read(manifest, list(manifest["periods"]))
        if schema_if_new is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        return create_empty_df(self.spark, schema_if_new)

    def write(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(load_document(self.spark, self._manifests) | {"periods": {}}, df)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the partitions present in ``updates_df`` by applying ``merge_fn`` to their existing and new rows.

        ``merge_fn`` can identify existing rows by ``is_stored``. Repeating the most recently committed
        ``batch_id`` is a no-op, so replaying a batch is idempotent.
        """
        manifest = load_document(self.spark, self._manifests)
        if batch_id is not None and manifest.get("delivery") == batch_id:
            return
        combined_df = derive(updates_df, is_stored="false")
        if affected_periods := self._touched(manifest, updates_df):
            combined_df = combined_df.unionByName(
                derive(
                    self._read(manifest, affected_periods).select(*updates_df.columns),
                    is_stored="true",
                )
            )
        self._commit(manifest, merge_fn(combined_df).drop("is_stored"), batch_id)
