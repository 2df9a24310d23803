"""Read and write the landed grid (``model=M/date=YYYY-MM-DD/hour=H/*.parquet``), usable as ``forecast_grid``."""

from pyspark.sql import DataFrame, SparkSession

from ridgecast.functions import derive
from ridgecast.schema import RUN_KEY, VARIABLES, float_fields_ddl
from ridgecast.sources.folders import is_directory
from ridgecast.sources.partitioned import (
    PARQUET_OPTIONS,
    RUN_PARTITION_COLUMNS,
    range_partition,
    read_run_partitions,
    overwrite_partitions,
)

_NODE_KEY = ("step", "lat", "lon")
_GRID_SCHEMA = f"init_time timestamp_ntz, step int, lat double, lon double, {float_fields_ddl(VARIABLES)}"


def _with_partition_columns(df: DataFrame) -> DataFrame:
    return derive(df, date="date(init_time)", hour="hour(init_time)")


class LandedGrid:
    """Grid table partitioned by run and sorted by step and node, so that spatial filters can skip row groups."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @staticmethod
    def _arranged(grid_df: DataFrame) -> DataFrame:
        return range_partition(
            _with_partition_columns(grid_df), *RUN_PARTITION_COLUMNS, "step"
        )

    def replace(self, grid_df: DataFrame) -> None:
        """Write complete runs, overwriting their existing partitions."""
        overwrite_partitions(
            self._arranged(grid_df), self.path, RUN_PARTITION_COLUMNS, _NODE_KEY
        )

    def append(self, grid_df: DataFrame) -> None:
        """Append rows to their run partitions."""
        writer = (
            self._arranged(grid_df)
            .sortWithinPartitions(*RUN_PARTITION_COLUMNS, *_NODE_KEY)
            .write.partitionBy(*RUN_PARTITION_COLUMNS)
        )
        writer.options(**PARQUET_OPTIONS).parquet(self.path, mode="append")

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return is_directory(self.spark, self.path)

    def read(self, runs_df: DataFrame | None = None) -> DataFrame:
        """Read the grid, optionally limited to the partitions of ``runs_df`` (``model``, ``init_time``)."""
        partitions_df = (
            None
            if runs_df is None
            else _with_partition_columns(runs_df).select(*RUN_PARTITION_COLUMNS)
        )
        grid_df = read_run_partitions(
            self.spark, self.path, _GRID_SCHEMA, only=partitions_df
        )
        return grid_df.select(*RUN_KEY, *_NODE_KEY, *VARIABLES)
