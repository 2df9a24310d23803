"""List directory trees as DataFrames with the listing table schema. File contents are never read."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridgecast.functions.object_keys import DATASET_FOLDER
from ridgecast.functions.times import to_utc
from ridgecast.session import create_empty_df, get_task_count
from ridgecast.sources.folders import (
    glob_any_of,
    is_directory,
    find_last_match,
    escape_glob,
    qualify_path,
)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = (
    "object_key string, modified timestamp_ntz, size_bytes bigint, file_path string"
)
# Spark sizes splits as if it will read the files, a few per task. A listing only needs metadata, so coalesce them.
_SPLITS_PER_TASK = 256


def _to_listing(files_df: DataFrame, root: str) -> DataFrame:
    return files_df.selectExpr(
        f"substr(path, {len(qualify_path(files_df.sparkSession, root).rstrip('/')) + 2}) AS object_key",
        f"{to_utc('modificationTime')} AS modified",
        "length AS size_bytes",
        "_metadata.file_path",
    )


def source_partition_glob(run_dates: Sequence[date] | None) -> str:
    """Build a glob for the ``CODE/YYYY/MMDD`` source directories of ``run_dates``. None matches everything."""
    return (
        "*"
        if run_dates is None
        else "*/" + glob_any_of(f"{run_date:%Y/%m%d}" for run_date in run_dates)
    )


def output_partition_glob(run_dates: Sequence[date] | None) -> str:
    """Build a glob for the published partitions of ``run_dates``. None matches everything."""
    return (
        "*"
        if run_dates is None
        else f"{DATASET_FOLDER}/model=*/date={glob_any_of(run_dates)}"
    )


def list_files(spark: SparkSession, root: str, path_glob: str = "*") -> DataFrame:
    """Recursively list the files under ``root``, with keys relative to it. Empty and hidden files are excluded.

    ``path_glob`` restricts the listing, for example to specific dates: ``*/2026/04{19,20}``.
    """
    pattern = f"{escape_glob(root.rstrip('/'))}/{path_glob}"
    if not is_directory(spark, root) or find_last_match(spark, pattern) is None:
        return create_empty_df(spark, _LISTING_SCHEMA)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(root if path_glob == "*" else pattern)
    return _to_listing(
        files_df.coalesce(
            max(
                files_df.rdd.getNumPartitions() // _SPLITS_PER_TASK,
                get_task_count(files_df),
            )
        ),
        root,
    )


def stream_options(bytes_per_batch: int) -> dict[str, str]:
    """Return file stream options. Overrides ``maxFileAge``, as Spark ignores files over a week late by default."""
    return {"maxBytesPerTrigger": str(bytes_per_batch), "maxFileAge": "36500d"}


def stream_file_listing(
    spark: SparkSession, root: str, bytes_per_batch: int
) -> DataFrame:
    """Return a streaming version of ``list_files`` that emits one row per new file."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    return _to_listing(
        reader.options(
            recursiveFileLookup=True, **stream_options(bytes_per_batch)
        ).load(root),
        root,
    )
