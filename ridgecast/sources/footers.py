"""Read Parquet footers on the executors without reading the data pages."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from ridgecast.session import ship_package
from ridgecast.sources.task_files import locate

_FOOTER_SCHEMA = StructType().add("row_group_bytes", ArrayType(LongType()))
_FOOTER_SCHEMA.add("column_names", ArrayType(StringType())).add(
    "column_types", ArrayType(StringType())
)


def _read_footer(uri: str) -> dict[str, list]:
    fs, path = locate(uri)
    try:
        metadata = pq.read_metadata(path, filesystem=fs)
    except (OSError, pa.ArrowInvalid):
        return {}
    row_groups = map(metadata.row_group, range(metadata.num_row_groups))
    sizes = [
        sum(group.column(i).total_compressed_size for i in range(group.num_columns))
        for group in row_groups
    ]
    physical_types = [column.physical_type for column in metadata.schema]
    return {
        "row_group_bytes": sizes,
        "column_names": metadata.schema.names,
        "column_types": physical_types,
    }


def _add_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        footers = [_read_footer(uri) for uri in batch["file_path"].to_pylist()]
        footer_batch = pa.RecordBatch.from_pylist(
            footers, to_arrow_schema(_FOOTER_SCHEMA)
        )
        yield pa.record_batch(
            batch.columns + footer_batch.columns,
            batch.column_names + footer_batch.column_names,
        )


def with_footer_metadata(files_df: DataFrame) -> DataFrame:
    """Add ``row_group_bytes``, ``column_names`` and physical ``column_types`` for each URI in ``file_path``.

    All three columns are null if the file is unreadable.
    """
    spark = files_df.sparkSession
    ship_package(spark)
    repartitioned_df = files_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    return repartitioned_df.mapInArrow(
        _add_footers, StructType([*files_df.schema, *_FOOTER_SCHEMA])
    )
