"""Interleave sources at target weights using Pfair scheduling, in Spark SQL.

For a source of weight w, block j (zero-based) is released at slot floor(j / w) and must be scheduled before
slot ceil((j + 1) / w). Assigning each slot to the released block with the earliest deadline satisfies all these
windows (Baruah, Cohen, Plaxton and Varvel, 1996). After any number of slots, each source is therefore less than
one block away from its target share.

Weights, blocks and slots are all DataFrames, so any number of sources is supported; ``deadlines`` assigns the slots.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgecast.functions import derive, aliased_columns, over
from ridgecast.llm.deadlines import earliest_deadline_first
from ridgecast.llm.frames import deduplicate_by_id
from ridgecast.operators.skew import Lookup, join_lookup, broadcast_if_small
from ridgecast.session import checkpoint, get_task_count

SCHEDULE_COLUMNS = ("weight", "block", "release", "deadline", "slot", "position")
# Scales fractional shares to integers at roughly double precision.
WEIGHT_SCALE = 10**15
_BLOCKS_PER_RANGE = 4096
# A non-null join key that is empty only for the null source.
_STREAM_KEY_EXPR = "coalesce('=' || string(source), '')"
_INVALID_WEIGHTS_MESSAGE = (
    "Weights must be whole numbers from 0 up, one for each source."
)

Weights = DataFrame | Mapping[str | None, int]


def compute_temperature_weights(
    documents: DataFrame, exponent: float = 0.5, max_boost: float | None = None
) -> DataFrame:
    """Compute an integer ``weight`` per ``source``, proportional to its row count raised to ``exponent``.

    A very small source runs out and ends the mix early. To prevent that, ``max_boost`` caps each weight at that
    multiple of the source's natural share of ``WEIGHT_SCALE``. Rows with a null source are treated as one source.
    """
    source_counts = checkpoint(
        documents.groupBy(F.col("source").cast("string").alias("source")).count()
    )
    tempered_count = F.pow("count", F.lit(exponent))
    # Sum as decimals because a sum of doubles depends on row order.
    total_rows, normaliser = source_counts.agg(
        F.sum("count"), F.sum(tempered_count.cast("decimal(38, 12)"))
    ).first()
    share = tempered_count / float(normaliser or 1)
    if max_boost is not None:
        share = F.least(share, F.col("count") * max_boost / (total_rows or 1))
    return source_counts.select("source", F.ceil(share * WEIGHT_SCALE).alias("weight"))


def _build_stream_lookup(spark: SparkSession, weights: Weights) -> Lookup:
    """Validate the weights and build a lookup from ``stream`` to weight (``parts``), with their sum as ``total``."""
    if isinstance(weights, Mapping):
        if any(weight != int(weight) for weight in weights.values()):
            raise ValueError(_INVALID_WEIGHTS_MESSAGE)
        columns = [
            pa.array(list(weights), pa.string()),
            pa.array(map(int, weights.values()), pa.int64()),
        ]
        weights = spark.createDataFrame(pa.table(columns, ["source", "weight"]))
    is_valid_expr = (
        "count(*) = 1 AND count_if(weight >= 0 AND weight = bigint(weight)) = 1"
    )
    stream_weights = weights.groupBy(*aliased_columns(stream=_STREAM_KEY_EXPR)).agg(
        *aliased_columns(parts="bigint(max(weight))", is_sound=is_valid_expr)
    )
    streams = Lookup.of(
        stream_weights,
        total="coalesce(sum(parts), 0)",
        unsound="count_if(NOT is_sound)",
    )
    if streams.figures["unsound"]:
        raise ValueError(_INVALID_WEIGHTS_MESSAGE)
    return streams._replace(rows=streams.rows.drop("is_sound"))


def _schedule_blocks(df: DataFrame, streams: Lookup, block_rows: int) -> DataFrame:
    """Assign a window and ``slot`` to each weighted stream's blocks, plus a sentinel block (``lacks``) past its end."""
    total_weight = max(1, streams.figures["total"])
    stream_sizes = streams.rows.filter("parts > 0").join(
        df.groupBy("stream").count(), "stream", "left"
    )
    stream_sizes = derive(
        stream_sizes,
        n_blocks=f"(coalesce(count, 0) + {block_rows - 1}) DIV {block_rows}",
    )
    block_ranges = derive(
        stream_sizes, start=f"explode(sequence(0L, n_blocks, {_BLOCKS_PER_RANGE}L))"
    )
    block_ranges = block_ranges.repartition(get_task_count(df), "stream", "start")
    blocks = derive(
        block_ranges,
        block=f"explode(sequence(start, least(start + {_BLOCKS_PER_RANGE - 1}, n_blocks)))",
    )
    windows = blocks.selectExpr(
        "stream",
        "nullif(stream, '') AS name",
        f"parts / {total_weight}D AS weight",
        "block",
        "block = n_blocks AS lacks",
        f"block * {total_weight}BD DIV parts AS release",
        f"((block + 1) * {total_weight}BD + parts - 1) DIV parts AS deadline",
    )
    return earliest_deadline_first(windows, "name").drop("name")


def _with_stream_rank(df: DataFrame) -> DataFrame:
    """Add each row's ``rank`` by ``draw`` within its ``stream``, without sorting a whole stream in one task.

    Rows are range-partitioned by ``draw``. A row's rank is its rank within its range plus the row count of earlier ranges.
    """
    range_bits = max(
        8,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2,
    )
    df = derive(df, range=f"shiftright(draw, {64 - range_bits})")
    offset_expr = f"sum(count) {over(['stream'], 'range')} - count AS earlier"
    offsets = broadcast_if_small(
        df.groupBy("stream", "range").count().selectExpr("stream", "range", offset_expr)
    )
    local_rank_expr = f"row_number() {over(['stream', 'range'], 'draw, doc_id')}"
    return derive(
        df.join(offsets, ["stream", "range"]), rank=f"earlier + {local_rank_expr} - 1"
    )


def schedule_sources(
    documents: DataFrame, weights: Weights, block_rows: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each document a position in a mix that interleaves sources in proportion to ``weights``.

    Weights are integers, given as a mapping or as a DataFrame of ``source`` and ``weight``. The source None covers
    null and all unlisted sources. Each source is shuffled by a hash of the id and split into blocks
    of ``block_rows`` documents; the last block may be partial.

    Returns ``doc_id``, ``source``, the source's normalised ``weight``, the document's ``block`` with its
    ``release``, ``deadline`` and ``slot``, and its ``position`` in the mix. ``in_mix`` is true until the first
    slot whose source is exhausted; later blocks stay within their windows, with gaps between them. Documents from
    a source with no weight are unscheduled and excluded from the mix. Rows with a null id are dropped, and
    documents are deduplicated by id.
    """
    if block_rows < 1:
        raise ValueError("A block needs at least one row.")
    streams = _build_stream_lookup(documents.sparkSession, weights)
    df = derive(
        deduplicate_by_id(documents.select("doc_id", "source")), stream=_STREAM_KEY_EXPR
    )
    df = derive(
        join_lookup(df, streams, ["stream"], "doc_id", "left"),
        stream="if(parts IS NULL, '', stream)",
    )
    df = checkpoint(
        df.select(
            "doc_id",
            "source",
            "stream",
            F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
        )
    )
    slots = Lookup.of(
        _schedule_blocks(df, streams, block_rows),
        horizon="coalesce(min(if(lacks, slot, NULL)), 0)",
    )
    scheduled = derive(_with_stream_rank(df), block=f"rank DIV {block_rows}").join(
        slots.side, ["stream", "block"], "left"
    )
    return scheduled.selectExpr(
        "doc_id",
        "source",
        "coalesce(weight, 0D) AS weight",
        "if(slot IS NULL, NULL, block) AS block",
        "release",
        "deadline",
        "slot",
        f"slot * {block_rows} + rank % {block_rows} AS position",
        f"coalesce(slot < {slots.figures['horizon']}, false) AS in_mix",
    )


def mix_sources(
    documents: DataFrame, weights: Weights, block_rows: int = 4, seed: int = 0
) -> DataFrame:
    """Return the documents that ``schedule_sources`` includes in the mix, in order, with ``SCHEDULE_COLUMNS`` added."""
    schedule = schedule_sources(
        documents := deduplicate_by_id(documents), weights, block_rows, seed
    )
    positions = broadcast_if_small(
        schedule.filter("in_mix").select("doc_id", *SCHEDULE_COLUMNS)
    )
    return (
        documents.drop(*SCHEDULE_COLUMNS).join(positions, "doc_id").orderBy("position")
    )
