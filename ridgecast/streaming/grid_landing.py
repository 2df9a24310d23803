"""Ingest a stream of grid rows exactly once."""

from pyspark.sql import DataFrame, SparkSession

from ridgecast.functions import aliased_columns
from ridgecast.operators import grid
from ridgecast.schema import GRID_KEY, RUN_KEY, RUN_STEP_KEY
from ridgecast.sources.folders import join_path
from ridgecast.sources.landed import LandedGrid
from ridgecast.sources.tables import Tables
from ridgecast.streaming import run_foreach_batch


class GridLanding:
    """Streams the forecast grid into ``<output>/grid``.

    The target table doubles as the deduplication state: each batch is anti-joined against only its own runs'
    partitions, and the new nodes are appended. This drops duplicates of any age, including replayed batches.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = join_path(output, "grid_landing")
        self.grid = LandedGrid(spark, join_path(output, "grid"))

    def progress(self) -> DataFrame:
        """Return the ingested node count and the null count and mean of 2 m temperature, per run and step."""
        by_step = self.grid.read().groupBy(*RUN_STEP_KEY)
        return by_step.agg(
            *aliased_columns(
                nodes="count(*)", missing_t2="count_if(t2 IS NULL)", mean_t2="avg(t2)"
            )
        )

    def absorb(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Deduplicate a micro-batch and append the nodes that are not already stored."""
        nodes_df = grid.deduplicate_nodes(batch_df)
        if self.grid.exists():
            nodes_df = nodes_df.join(
                self.grid.read(batch_df.select(*RUN_KEY)), [*GRID_KEY], "left_anti"
            )
        self.grid.append(nodes_df)

    def run(self, tables: Tables, trigger_interval: str | None = None) -> None:
        """Process the available grid rows, or keep polling for more at ``trigger_interval``."""
        run_foreach_batch(
            grid.without_nan(tables.stream("forecast_grid")),
            self._output,
            self.absorb,
            trigger_interval,
        )
