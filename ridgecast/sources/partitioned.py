"""Read and write sorted, partitioned Parquet. A rerun overwrites only the partitions it writes to."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.errors import NumberFormatException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession

from ridgecast.functions import derive
from ridgecast.operators.skew import Lookup, join_lookup
from ridgecast.session import create_empty_df, get_task_count
from ridgecast.sources.folders import glob_any_of, find_last_match, escape_glob

RUN_PARTITION_COLUMNS = {"model": "string", "date": "date", "hour": "int"}

DATA_FILE_GLOB = "*.parquet"
DISTINCT_DAYS_EXPR = "array_join(sort_array(collect_set(string(date))), ' ')"

PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "3",
    "parquet.writer.version": "v2",
    "parquet.block.row.count.limit": "1000000",
}


def range_partition(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Range-partition ``df`` by ``keys`` to distribute rows evenly across tasks.

    A large output partition is split across tasks, while a small one stays in one file. The task count is
    fixed, because many small partitions need as many writers as a few large ones.
    """
    return df.repartitionByRange(get_task_count(df), *keys)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Collection[str], sort_by: Sequence[str]
) -> None:
    """Write ``df`` to ``path`` with dynamic partition overwrite, replacing only partitions present in ``df``."""
    writer = df.sortWithinPartitions(*partition_by, *sort_by).write.partitionBy(
        *partition_by
    )
    writer.options(partitionOverwriteMode="dynamic", **PARQUET_OPTIONS).parquet(
        path, mode="overwrite"
    )


def read_run_partitions(
    spark: SparkSession,
    path: str,
    data_schema: str,
    partition_columns: Mapping[str, str] = RUN_PARTITION_COLUMNS,
    only: DataFrame | None = None,
    file_format: str = "parquet",
    file_glob: str = DATA_FILE_GLOB,
) -> DataFrame:
    """Read a dataset partitioned by ``partition_columns`` (name to type), adding ``file_path`` and ``file_row``.

    Hidden files, files not matching ``file_glob`` and files outside the leaf partition directories are ignored.
    ``only`` selects the partitions to read: just its dates' directories are listed, and a semi join filters them.
    """
    partition_globs = [f"{name}=*" for name in partition_columns]
    schema = ", ".join(
        [
            data_schema,
            *(f"{name} {data_type}" for name, data_type in partition_columns.items()),
        ]
    )
    if only is not None:
        partition_name_expr = f"concat_ws('/', {', '.join(f'string({column})' for column in only.columns)})"
        lookup = Lookup.of(
            only.distinct().selectExpr(
                f"{partition_name_expr} AS partition_name", "date"
            ),
            days=DISTINCT_DAYS_EXPR,
        )
        partition_globs[1] = f"date={glob_any_of(lookup.figures['days'].split())}"
        # Spark applies dynamic partition pruning only if the other side of the join has a filter.
        lookup = lookup._replace(
            rows=lookup.rows.filter("partition_name > ''").drop("date")
        )

    def load(depth: int) -> DataFrame:
        path_glob = "/".join([escape_glob(path), *partition_globs[:depth]])
        if find_last_match(spark, path_glob) is None:
            return create_empty_df(
                spark, f"{schema}, file_path string, file_row bigint"
            )
        reader = spark.read.format(file_format).schema(schema)
        reader = reader.options(
            basePath=path, pathGlobFilter=file_glob, ignoreInvalidPartitionPaths=True
        )
        row_index_expr = "_metadata.row_index" if file_format == "parquet" else "0L"
        # Spark writes empty and null partition values the same way, so an empty model reads back as null.
        df = derive(
            reader.load(path_glob),
            file_path="_metadata.file_path",
            file_row=row_index_expr,
            model="coalesce(model, '')",
        )
        if only is None:
            return df
        filtered_df = join_lookup(
            derive(df, partition_name=partition_name_expr),
            lookup,
            ["partition_name"],
            "file_path",
            "left_semi",
        )
        return filtered_df.drop("partition_name")

    try:
        return load(1 if only is None else 2)
    except (SparkRuntimeException, NumberFormatException):
        # An unexpected file or directory broke partition discovery. Globbing leaf partitions is slower but reliable.
        partition_globs[2:] = [
            f"{name}={{[0-9],[0-9][0-9]}}" for name in list(partition_columns)[2:]
        ]
        return load(len(partition_globs))
