"""Rewrite many-file partitions as one sorted ``data.parquet`` each, an address that web readers can rely on.

The new files are written apart first. Each is then moved into its partition, and only after that do the
old files leave, for ``<root>/_superseded``. Nothing is deleted. A stop in between leaves some rows in two
files; the next start sees that from the names, and keeps each such row once.
"""

import logging
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgecast.functions import derive, aliased_columns
from ridgecast.schema import MEASURES, PARTITION_COLUMNS
from ridgecast.session import checkpoint, ship_package, side_jobs, get_task_count
from ridgecast.sources.archive import Archive
from ridgecast.sources.folders import to_uri, join_path
from ridgecast.sources.reports import write_report
from ridgecast.sources.task_files import locate, move_file

COMPACTED_FILE_NAME = "data.parquet"
_BACKUP_PREFIX = "displaced-"


def _list_data_files(file_system: fs.FileSystem, folder: str) -> list[str]:
    entries = file_system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return [
        entry.base_name
        for entry in entries
        if entry.extension == "parquet" and entry.base_name[0] not in "._"
    ]


def swap_files(
    file_system: fs.FileSystem,
    folder: str,
    staging_dir: str,
    backup_dir: str,
    old_names: list[str],
) -> None:
    """Replace the old files with the staged file. No rows are lost if this is interrupted or retried."""
    existing_names = set(_list_data_files(file_system, folder))
    for name in _list_data_files(file_system, staging_dir):
        if COMPACTED_FILE_NAME in existing_names:
            existing_names.add(
                backup_name := f"{_BACKUP_PREFIX}{uuid.uuid4().hex}.parquet"
            )
            move_file(
                file_system,
                f"{folder}/{COMPACTED_FILE_NAME}",
                f"{folder}/{backup_name}",
            )
        move_file(
            file_system, f"{staging_dir}/{name}", f"{folder}/{COMPACTED_FILE_NAME}"
        )
        existing_names.add(COMPACTED_FILE_NAME)
    if COMPACTED_FILE_NAME in existing_names:
        file_system.create_dir(backup_dir)
        for name in existing_names - {COMPACTED_FILE_NAME}:
            if name in old_names or name.startswith(_BACKUP_PREFIX):
                move_file(file_system, f"{folder}/{name}", f"{backup_dir}/{name}")


def _swap_partitions(
    attic_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, backup_root = locate(attic_uri)
    for batch in batches:
        for staged_uri, old_uris in zip(
            batch["file_path"].to_pylist(), batch["old_files"].to_pylist()
        ):
            folders, _, old_names = zip(
                *(locate(uri)[1].rpartition("/") for uri in old_uris)
            )
            partition_path = "/".join(folders[0].split("/")[-len(PARTITION_COLUMNS) :])
            swap_files(
                file_system,
                folders[0],
                locate(staged_uri)[1].rpartition("/")[0],
                f"{backup_root}/{partition_path}",
                list(old_names),
            )
        yield batch


def _find_uncompacted_partitions(archive: Archive) -> DataFrame:
    """The partitions that have another file than ``data.parquet``, with their files and those files' columns."""
    files_df = derive(archive.files(), name="substring_index(file_path, '/', -1)")
    partitions_df = files_df.groupBy(*PARTITION_COLUMNS).agg(
        *aliased_columns(
            old_files="collect_list(file_path)",
            columns="sort_array(array_distinct(flatten(collect_set(column_names))))",
            is_readable="every(column_names IS NOT NULL)",
            is_compact=f"every(name = '{COMPACTED_FILE_NAME}')",
            may_repeat=f"any(name = '{COMPACTED_FILE_NAME}' OR startswith(name, '{_BACKUP_PREFIX}'))",
        )
    )
    unknown_columns = F.array_except(
        "columns", F.lit(["h3_index", "valid_time", *MEASURES, *archive.labels])
    )
    skip_reason = F.when(~F.col("is_readable"), "unreadable_file").when(
        F.size(unknown_columns) > 0, "unknown_columns"
    )
    return partitions_df.filter("NOT is_compact").withColumn("problem", skip_reason)


def compact(archive: Archive) -> DataFrame:
    """Compact all uncompacted partitions using only the stored files, and report how many ``files`` each had.

    Each partition keeps the measure columns present in its files. Partitions with an unreadable file or with
    columns outside the archive schema are reported and skipped. Each partition is written by a single task.
    """
    spark = archive.spark
    uncompacted_df = checkpoint(_find_uncompacted_partitions(archive))
    eligible_df = uncompacted_df.filter("problem IS NULL")
    staging = Archive(
        spark,
        join_path(archive.root, "_staged", uuid.uuid4().hex),
        labels=archive.labels,
        one_file=True,
    )

    def stage_partitions(columns: list[str], needs_dedup: bool) -> None:
        partitions_df = eligible_df.filter(
            (F.col("columns") == F.lit(columns)) & (F.col("may_repeat") == needs_dedup)
        )
        df = archive.read(partitions_df.select(*PARTITION_COLUMNS)).select(
            *PARTITION_COLUMNS, *columns
        )
        staging.replace(df.distinct() if needs_dedup else df)

    with side_jobs(spark) as submit:
        submit(
            write_report,
            uncompacted_df.dropna(subset="problem").select(
                *PARTITION_COLUMNS, "problem"
            ),
            archive.root,
            "not_compacted",
        )
        for schema_group in (
            eligible_df.select("columns", "may_repeat").distinct().collect()
        ):
            submit(stage_partitions, *schema_group)

    ship_package(spark)
    swaps_df = (
        eligible_df.select(*PARTITION_COLUMNS, "old_files")
        .join(staging.listing(), [*PARTITION_COLUMNS])
        .repartition(get_task_count(eligible_df))
    )
    swapped_df = swaps_df.mapInArrow(
        partial(_swap_partitions, to_uri(spark, archive.new_attic())), swaps_df.schema
    )
    report_df = swapped_df.selectExpr(*PARTITION_COLUMNS, "size(old_files) AS files")
    return write_report(report_df, archive.root, "compacted_partitions", logging.INFO)
