"""Read and write the published dataset: ``weather/model=M/date=YYYY-MM-DD/hour=H/h3_res=R/*.parquet``."""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgecast.functions import cell_ids, derive, aliased_columns
from ridgecast.functions.object_keys import DATASET_FOLDER, partition_folder
from ridgecast.schema import MEASURES, PARTITION_COLUMNS, ROW_KEY, get_measure_columns
from ridgecast.session import side_jobs
from ridgecast.sources.cell_ranges import SINGLE_RANGE, CellRanges
from ridgecast.sources.folders import join_path, move
from ridgecast.sources.footers import with_footer_metadata
from ridgecast.sources.listings import BINARY_FILE_SCHEMA, list_files
from ridgecast.sources.partitioned import (
    DATA_FILE_GLOB,
    RUN_PARTITION_COLUMNS,
    range_partition,
    read_run_partitions,
    overwrite_partitions,
)
from ridgecast.sources.tables import FORECAST_FILE_SCHEMA

_PARTITION_COLUMNS = RUN_PARTITION_COLUMNS | {"h3_res": "int"}

# File boundaries align with blocks of 2^16 cell ids. With 21 time steps, a block is about one full row group.
_FILE_BLOCK_BITS = 16


def _split_by_layout(
    df: DataFrame, layouts: Mapping[str, tuple[str, ...]]
) -> Iterator[DataFrame]:
    """Yield one DataFrame per group of models that store the same measures, dropping the other measures."""
    measures = set(get_measure_columns(df.columns))
    models_by_excluded_measures: dict[frozenset[str], list[str]] = defaultdict(list)
    for model, stored_measures in layouts.items():
        if not measures <= set(stored_measures):
            models_by_excluded_measures[
                frozenset(measures - set(stored_measures))
            ].append(model)
    for excluded_measures, models in models_by_excluded_measures.items():
        is_in_group = F.col("model").isin(models)
        yield df.filter(is_in_group).drop(*excluded_measures)
        df = df.filter(~is_in_group)
    yield df


class Archive:
    """A published dataset stored under ``root`` and an optional ``prefix``.

    ``labels`` maps extra column names, such as a region, to their types. ``one_file`` writes a single
    file per partition for readers that require it, which limits each partition to one write task.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        labels: Mapping[str, str] | None = None,
        one_file: bool = False,
    ):
        self.spark = spark
        self.root = join_path(root, prefix)
        self.path = join_path(self.root, DATASET_FOLDER)
        self.labels = dict(labels or {})
        self.one_file = one_file

    def arranged(
        self, df: DataFrame, cell_ranges: CellRanges | None = None
    ) -> DataFrame:
        """Repartition ``df`` for writing. Without ``cell_ranges``, range boundaries are found by sampling."""
        if self.one_file:
            cell_ranges = SINGLE_RANGE
        if cell_ranges is None:
            return range_partition(
                df,
                *PARTITION_COLUMNS,
                F.expr(cell_ids.id_block("h3_index", _FILE_BLOCK_BITS)),
            )
        return cell_ranges.spread(df, *PARTITION_COLUMNS)

    def replace(
        self,
        df: DataFrame,
        layouts: Mapping[str, tuple[str, ...]] | None = None,
        is_arranged: bool = False,
    ) -> None:
        """Write ``df`` sorted by cell and time, overwriting only the partitions that it contains.

        ``layouts`` maps models to the measures to write. Models that are not listed keep all measures.
        """
        with side_jobs(self.spark) as submit:
            for group_df in _split_by_layout(df, layouts or {}):
                submit(
                    self._write, group_df if is_arranged else self.arranged(group_df)
                )

    def _write(self, df: DataFrame, *extra_partition_cols: str) -> None:
        sort_cols = ("h3_index", "valid_time", *self.labels)
        partition_cols = (*_PARTITION_COLUMNS, *extra_partition_cols)
        df = df.withColumnsRenamed({"run_date": "date", "run_hour": "hour"})
        overwrite_partitions(
            df.select(*sort_cols, *get_measure_columns(df.columns), *partition_cols),
            self.path,
            partition_cols,
            sort_cols,
        )

    def write_bundles(
        self, batches: Iterable[DataFrame], is_arranged: bool = False
    ) -> DataFrame:
        """Write each ``bundle`` of each batch to its own subpartition and return every ``file_path`` in the dataset.

        Each batch is written before the next is requested. If ``is_arranged`` is set, batches are not repartitioned.
        """
        id_block = F.expr(cell_ids.id_block("h3_index", _FILE_BLOCK_BITS))
        for batch_index, batch_df in enumerate(batches):
            df = derive(batch_df, bundle=f"bundle || '-{batch_index}'")
            self._write(
                (
                    df
                    if is_arranged
                    else range_partition(df, *PARTITION_COLUMNS, "bundle", id_block)
                ),
                "bundle",
            )
        return list_files(self.spark, self.path).select("file_path")

    def new_attic(self) -> str:
        """Return a unique backup path outside the dataset for superseded files. Expiry is up to the storage owner."""
        return join_path(
            self.root,
            "_superseded",
            f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}",
        )

    def retire(self, partitions_df: DataFrame) -> None:
        """Soft-delete partitions by moving them to a backup directory, from which they can be restored."""
        files_df = self.load("binaryFile", BINARY_FILE_SCHEMA, partitions_df)
        backup_dir = self.new_attic()
        for (partition_dir,) in (
            files_df.selectExpr("regexp_replace(path, '/[^/]*$', '')")
            .distinct()
            .toLocalIterator()
        ):
            move(
                self.spark,
                partition_dir,
                join_path(
                    backup_dir, *partition_dir.split("/")[-len(_PARTITION_COLUMNS) :]
                ),
            )

    def load(
        self,
        file_format: str,
        schema: str,
        partitions_df: DataFrame | None = None,
        file_glob: str = DATA_FILE_GLOB,
    ) -> DataFrame:
        """Read the data files with a custom schema, adding the partition columns, ``file_path`` and ``file_row``."""
        if partitions_df is not None:
            partitions_df = partitions_df.withColumnsRenamed(
                {"run_date": "date", "run_hour": "hour"}
            )
        df = read_run_partitions(
            self.spark,
            self.path,
            schema,
            _PARTITION_COLUMNS,
            partitions_df,
            file_format,
            file_glob,
        )
        return df.withColumnsRenamed({"date": "run_date", "hour": "run_hour"})

    def _scan(
        self, partitions_df: DataFrame | None = None, file_glob: str = DATA_FILE_GLOB
    ) -> DataFrame:
        label_fields = (
            f"{name} {data_type}" for name, data_type in self.labels.items()
        )
        return self.load(
            "parquet",
            ", ".join([FORECAST_FILE_SCHEMA, *label_fields]),
            partitions_df,
            file_glob,
        )

    def read(
        self, partitions_df: DataFrame | None = None, file_glob: str = DATA_FILE_GLOB
    ) -> DataFrame:
        """Read the dataset with a unified schema. Measures missing from a file are null.

        Filters on ``model``, ``run_date``, ``run_hour`` and ``h3_res`` prune partitions.
        If ``partitions_df`` specifies runs or partitions, directories for other dates are not even listed.
        ``file_glob`` selects the files to read. For archives that include legacy files, see ``ArchiveGenerations``.
        """
        return self._scan(partitions_df, file_glob).select(
            *ROW_KEY, *MEASURES, *self.labels
        )

    def read_with_paths(self, partitions_df: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but include each row's ``file_path``. Filters on that column prune files."""
        return self._scan(partitions_df).select(
            *ROW_KEY, *MEASURES, *self.labels, "file_path"
        )

    def read_located(self) -> DataFrame:
        """Like ``read``, but include each row's ``file_name`` and zero-based row index, ``file_row``."""
        location_cols = aliased_columns(
            file_name="substring_index(file_path, '/', -1)", file_row="file_row"
        )
        return self._scan().select(*ROW_KEY, *MEASURES, *self.labels, *location_cols)

    def listing(self, partitions_df: DataFrame | None = None) -> DataFrame:
        """Return the partition columns and ``file_path`` of each data file, without opening any files."""
        return self.load("binaryFile", BINARY_FILE_SCHEMA, partitions_df).select(
            *PARTITION_COLUMNS, "file_path"
        )

    def files(self, partitions_df: DataFrame | None = None) -> DataFrame:
        """Return the partition columns, ``file_path`` and Parquet footer metadata of each data file."""
        return with_footer_metadata(self.listing(partitions_df))

    def describe(self) -> DataFrame:
        """Compute each partition's directory, counts, cell and time bounds, and compressed size from its files."""
        stats = self._scan().groupBy(*PARTITION_COLUMNS)
        stats = stats.agg(
            *aliased_columns(
                folder=partition_folder(*PARTITION_COLUMNS),
                n_rows="count(*)",
                cells="count(DISTINCT h3_index)",
            ),
            *aliased_columns(min_index="min(h3_index)", max_index="max(h3_index)"),
            *aliased_columns(first_time="min(valid_time)", last_time="max(valid_time)"),
        )
        file_bytes_expr = (
            "aggregate(row_group_bytes, 0L, (total, bytes) -> total + bytes)"
        )
        files_by_partition = self.files().groupBy(*PARTITION_COLUMNS)
        return stats.join(
            files_by_partition.agg(
                *aliased_columns(
                    files="count(*)", compressed_bytes=f"sum({file_bytes_expr})"
                )
            ),
            [*PARTITION_COLUMNS],
        )

    def _measure_names(self, partitions_df: DataFrame | None = None) -> DataFrame:
        columns_df = self.files(partitions_df).selectExpr(
            "model", "explode(column_names) AS name"
        )
        measure_names_expr = (
            f"array_intersect(array{tuple(MEASURES)}, collect_set(name))"
        )
        return columns_df.groupBy("model").agg(
            *aliased_columns(names=measure_names_expr)
        )

    def stored_measures(self) -> DataFrame:
        """Count the distinct measures stored in each model's files."""
        return self._measure_names().selectExpr(
            "model", "size(names) AS stored_measures"
        )

    def layouts(
        self, partitions_df: DataFrame | None = None
    ) -> dict[str, tuple[str, ...]]:
        """Return each model's stored measures in the format that ``replace`` expects. Collects one row per model."""
        return {
            model: tuple(measures)
            for model, measures in self._measure_names(partitions_df).collect()
        }

    def fingerprints(self) -> DataFrame:
        """Hash each partition's file metadata for change detection, without opening any files."""
        files_df = self.load("binaryFile", BINARY_FILE_SCHEMA)
        fingerprint_expr = "bit_xor(xxhash64(substring_index(path, '/', -1), modificationTime, length))"
        return files_df.groupBy(*PARTITION_COLUMNS).agg(
            *aliased_columns(fingerprint=fingerprint_expr)
        )
