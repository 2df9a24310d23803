"""Track the live status of every run from the source and output listings."""

from pyspark.sql import DataFrame, SparkSession

from ridgecast.functions import derive, aliased_columns
from ridgecast.operators import runs
from ridgecast.schema import DEFAULT_RESOLUTION, PUBLISHED_RESOLUTIONS, RUN_KEY
from ridgecast.sources.folders import join_path
from ridgecast.sources.tables import Tables
from ridgecast.sources.versioned import VersionedTable
from ridgecast.streaming import run_foreach_batch

_STATUS_SCHEMA = "model string, init_time timestamp_ntz, object_key string, levels int, status string"


def _aggregate_by_run(sightings: DataFrame) -> DataFrame:
    """Aggregate file events into one status per run. Bit r of ``level_bits`` is set if resolution r has a data file."""
    runs_df = sightings.groupBy(*RUN_KEY).agg(
        *aliased_columns(object_key="max(object_key)", level_bits="bit_or(level_bits)")
    )
    status_expr = (
        f"CASE WHEN object_key IS NULL THEN 'orphan' WHEN getbit(level_bits, {DEFAULT_RESOLUTION}) = 0 THEN 'missing'"
        f" WHEN bit_count(level_bits) < {len(PUBLISHED_RESOLUTIONS)} THEN 'partial' ELSE 'complete' END"
    )
    return derive(runs_df, levels="bit_count(level_bits)", status=status_expr)


class RunStatus:
    """Streams both listings. Output may arrive before its source; a batch rewrites only its own year partitions."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = join_path(output, "run_status")
        self._table = VersionedTable(spark, self._output, period="year(init_time)")

    def read(self) -> DataFrame:
        """Return the status of each run seen so far: ``orphan``, ``missing``, ``partial`` or ``complete``."""
        return self._table.read(_STATUS_SCHEMA).drop("level_bits")

    def absorb(self, sightings: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of file events into the status table."""
        self._table.merge(sightings, _aggregate_by_run, batch_id)

    def run(self, tables: Tables, trigger_interval: str | None = None) -> None:
        """Process the available listings, or keep polling them at ``trigger_interval``."""
        source_files_df = runs.source_files(
            tables.stream("source_listing"), tables["forecast_models"]
        )
        output_files_df = runs.select_data_files(tables.stream("output_listing"))
        level_bit_expr = (
            f"if(h3_res IN {PUBLISHED_RESOLUTIONS}, shiftleft(1, h3_res), 0)"
        )
        events_df = source_files_df.selectExpr(
            *RUN_KEY, "object_key", "0 AS level_bits"
        ).unionByName(
            output_files_df.select(
                *RUN_KEY,
                *aliased_columns(object_key="string(NULL)", level_bits=level_bit_expr),
            )
        )
        run_foreach_batch(events_df, self._output, self.absorb, trigger_interval)
