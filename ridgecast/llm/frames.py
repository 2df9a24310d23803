"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ridgecast.llm.arrays import sizes_to_offsets
from ridgecast.llm.text import CHUNK_BYTES, chunks
from ridgecast.operators.skew import broadcast_if_small
from ridgecast.session import (
    ARROW_BATCH_BYTES_KEY,
    NO_BYTE_LIMIT,
    checkpoint,
    ship_package,
)

TextChunks = Iterator[tuple[pa.RecordBatch, list[str]]]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its upstream shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        cleanup_enabled_df = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return checkpoint(cleanup_enabled_df)


def release(*checkpoints: DataFrame) -> None:
    """Delete the checkpoint files of DataFrames created by ``stored``. They must not be read afterwards."""
    for df in checkpoints:
        spark = df.sparkSession
        checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(
            df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            checkpoint_path, True
        )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Return the documents, unchanged, whose id is (``left_semi``) or is not (``left_anti``) in ``ids``."""
    join_key = unique_column_name(documents, "listed_id")
    return documents.join(
        broadcast_if_small(ids.selectExpr(f"doc_id AS {join_key}").distinct()),
        F.expr(f"doc_id = {join_key}"),
        how,
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``. Among duplicates, keep the row whose JSON form sorts first.

    Only rows with a duplicate id are shuffled, and they are partially aggregated before the shuffle.
    """
    documents = documents.where("doc_id IS NOT NULL")
    duplicate_ids = (
        documents.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return documents
    duplicates = filter_by_ids(documents, duplicate_ids, "left_semi").select(
        "doc_id", F.struct("*").alias("row")
    )
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
    return filter_by_ids(documents, duplicate_ids, "left_anti").union(deduplicated)


def in_fold(n_folds: int, fold_index: int) -> Column:
    """Test whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold_index``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_index)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``limit`` documents, sampled by a hash of the id.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and an id with both counts
    as 1. Labels without a matching document do not count towards the limit. The limit bounds the broadcast size.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    matched_labels = labels_by_id.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return deduplicate_by_id(documents.select("doc_id", "text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )


def top_k_by_count(
    counts: DataFrame, key: str, limit: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``n`` in each ``per`` group, without sorting the rows.

    The cutoff comes from a histogram of the counts, with ties split into 64 buckets by a hash of ``key``.
    """
    ranked = counts.withColumn(
        "rank", F.col("n") * 64 + F.pmod(F.xxhash64(key), F.lit(64))
    )
    ranked = ranked.withColumn("group", F.xxhash64(*per, F.isnull("rank")))
    histogram = ranked.groupBy("group", "rank").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("group").orderBy(F.desc("rank"))
    )
    within_limit = histogram.withColumn("reached", cumulative_count).where(
        F.col("reached") <= limit
    )
    cutoffs = broadcast_if_small(
        within_limit.groupBy("group").agg(F.min("rank").alias("cut"))
    )
    return ranked.join(cutoffs, "group").where("rank >= cut").select(*counts.columns)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already does, since both the JVM and Python hold each batch."""
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) in (None, NO_BYTE_LIMIT):
        spark.conf.set(ARROW_BATCH_BYTES_KEY, 8 << 20)


def map_texts(
    df: DataFrame,
    partition_fn: Callable[[TextChunks], Iterator[dict]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition. It takes (record batch, texts) chunks and yields dicts of columns."""
    _configure_arrow_batch_size(df.sparkSession)
    arrow_schema = pa.schema(to_arrow_type(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text_chunks = (
            (batch[row_slice], texts)
            for batch in batches
            for row_slice, texts in chunks(batch["text"], chunk_bytes)
        )
        for columns in partition_fn(text_chunks):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def with_text_columns(
    df: DataFrame,
    compute_columns: Callable[[list[str]], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``compute_columns`` returns for a list of texts. Only ``text`` is sent to Python."""
    _configure_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batch(column: pa.Array) -> pa.Array:
        chunk_results = [pa.array([], pa.struct(fields))]
        for _, texts in chunks(column, chunk_bytes):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(compute_columns(texts), fields, strict=True)
            ]
            chunk_results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunk_results)

    # Mark the UDF nondeterministic, or a filter on its result would be pushed down and evaluate it a second time.
    udf_result = F.arrow_udf(process_batch, result_type).asNondeterministic()(
        F.col("text").cast("string")
    )
    temp_column = unique_column_name(df, "judged")
    columns = {field: F.col(temp_column)[field] for field in result_type.names}
    return df.withColumn(temp_column, udf_result).withColumns(columns).drop(temp_column)


def filter_by_text(
    documents: DataFrame, add_columns: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Return the rows, unchanged, where the columns that ``add_columns`` derives from ``text`` satisfy ``condition``."""
    return (
        add_columns(documents.select("text", F.struct("*").alias("row")))
        .where(condition)
        .select("row.*")
    )


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [np.asarray(table[name]) for name in names]


def list_column_to_matrix(
    table: pa.Table | pa.RecordBatch, name: str, width: int
) -> np.ndarray:
    """Convert a column of equal-length lists to a two-dimensional array."""
    return np.asarray(pc.list_flatten(table[name])).reshape(len(table), width)


def to_list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray | None = None
) -> pa.ListArray:
    """Build an Arrow list array with one list per segment or, if ``sizes`` is omitted, per matrix row."""
    if sizes is None:
        values, sizes = values.ravel(), np.full(len(values), values.shape[1])
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)
