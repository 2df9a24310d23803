"""Shuffle large numeric arrays as a small number of compressed blocks.

One Spark row per token costs about 20 bytes and a microsecond per shuffle. A block packs all of one task's
data for one shard, at a few bytes per token. With thousands of shards each block would again hold only a
few tokens, so ``ShuffleRouter`` merges blocks in intermediate relay partitions.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from ridgecast.llm.arrays import mix64

PACKED_BLOCK_SCHEMA = "shard int, parcel binary"
FAN_OUT = 256
_CODEC = "zstd"
_ELEMENTS_PER_RELAY_BATCH = 1 << 20


def rebatch_arrays(
    chunks: Iterable[Sequence[np.ndarray]], min_size: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate tuples of arrays into batches whose first array has at least ``min_size`` elements, except the last."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= min_size:
            batch, buffer, n_buffered = (
                [np.concatenate(column) for column in zip(*buffer)],
                [],
                0,
            )
            yield batch
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Split equal-length columns of 8-byte numbers into byte planes and compress them into one block."""
    planes = np.empty((len(columns), 8, len(columns[0])), np.uint8)
    for column_planes, column in zip(planes, columns):
        column_planes[:] = np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8).T
    return planes.shape[2].to_bytes(4, "little") + pa.compress(
        planes.ravel(), _CODEC, asbytes=True
    )


def unpack_columns(block: bytes, width: int) -> np.ndarray:
    """Decompress a block of ``width`` columns into an int64 array with one row per column."""
    length = int.from_bytes(block[:4], "little")
    planes = np.frombuffer(
        pa.decompress(block[4:], 8 * width * length, _CODEC), np.uint8
    )
    # np.stack copies a whole plane at a time, which is much faster than a transpose copying eight bytes at a time.
    return (
        np.stack(planes.reshape(width, 8, length).swapaxes(0, 1), axis=2)
        .view(np.int64)
        .reshape(width, length)
    )


def unpack_and_concat(blocks: pa.ChunkedArray, width: int) -> np.ndarray:
    """Unpack several blocks and concatenate their columns, skipping null blocks."""
    unpacked = [unpack_columns(block.as_py(), width) for block in blocks.drop_null()]
    return np.concatenate([np.empty((width, 0), np.int64), *unpacked], axis=1)


def build_block_table(
    shards: Sequence[int], blocks: Sequence[bytes], **constants: int
) -> pa.Table:
    """Build a table with the ``PACKED_BLOCK_SCHEMA`` columns, followed by one ``long`` column per constant."""
    columns = {
        "shard": pa.array(shards, pa.int32()),
        "parcel": pa.array(blocks, pa.binary()),
    }
    return pa.table(
        columns
        | {
            name: np.full(len(blocks), value, np.int64)
            for name, value in constants.items()
        }
    )


def partition_into_blocks(
    shards: np.ndarray, columns: Sequence[np.ndarray], **constants: int
) -> pa.Table:
    """Partition the columns into one packed block per non-empty shard, preserving element order."""
    downcast = shards.astype(np.min_scalar_type(shards.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    starts = np.flatnonzero(np.diff(downcast.take(order), prepend=-1))
    shard_ids = shards[order[starts]]
    shard_indices = np.split(order, starts)[1:]
    return build_block_table(
        shard_ids,
        [
            pack_columns([column.take(idx) for column in columns])
            for idx in shard_indices
        ],
        **constants
    )


def group_by_shard(blocks_df: DataFrame, n_shards: int) -> GroupedData:
    """Group blocks by shard, with one shard per partition."""
    return blocks_df.repartitionById(n_shards, "shard").groupBy("shard")


def _partition_to_relays(
    span: int, shards: np.ndarray, columns: Sequence[np.ndarray], **constants: int
) -> pa.Table:
    """Route each element to one of the ``span`` relays serving its range of ``span`` shards.

    The destination shard is appended as a column, except on the final hop. The sender's partition ID selects
    the relay, so a retried task routes every element the same way.
    """
    if span == 1:
        return partition_into_blocks(shards, columns, **constants)
    return partition_into_blocks(
        shards // span * span + TaskContext.get().partitionId() % span,
        [*columns, shards],
        **constants
    )


def _relay_batches(
    span: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    unpacked = (
        unpack_columns(block.as_py(), width + 1)
        for batch in batches
        for block in batch["parcel"]
    )
    for *columns, shards in rebatch_arrays(unpacked, _ELEMENTS_PER_RELAY_BATCH):
        yield from _partition_to_relays(span, shards, columns).to_batches()


@dataclass(frozen=True)
class ShuffleRouter:
    """A multi-hop shuffle to ``n_shards`` shards that splits each batch into at most ``fan_out`` blocks.

    Each hop resolves one digit of the destination shard, as in a butterfly network, and runs about one task per
    shard. The block count therefore scales with data size times hops, rather than with senders times shards.
    """

    n_shards: int
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("A route must split at least two ways.")

    @cached_property
    def spans(self) -> list[int]:
        """The number of shards each receiver serves after each hop. The last entry is always 1."""
        hops = next(hops for hops in count(1) if self.fan_out**hops >= self.n_shards)
        radix = next(radix for radix in count(1) if radix**hops >= self.n_shards)
        return [radix**remaining for remaining in reversed(range(hops))]

    def homes(self, keys: np.ndarray) -> np.ndarray:
        """Hash-partition the keys, returning the shard of each."""
        return (mix64(keys.view(np.uint64)) >> np.uint64(33)).view(
            np.int64
        ) * self.n_shards >> 31

    def send(
        self, shards: np.ndarray, columns: Sequence[np.ndarray], **constants: int
    ) -> pa.Table:
        """Build the first hop's blocks, in the format of ``partition_into_blocks``. Call this inside a Spark task."""
        return _partition_to_relays(self.spans[0], shards, columns, **constants)

    def relayed(self, sent_df: DataFrame, width: int) -> DataFrame:
        """Relay blocks sent with ``width`` columns, returning ``PACKED_BLOCK_SCHEMA`` rows keyed by destination shard."""
        blocks_df = sent_df.select("shard", "parcel")
        for span, next_span in zip(self.spans, self.spans[1:]):
            relay_df = blocks_df.repartitionById(
                -(-self.n_shards // span) * span, "shard"
            )
            blocks_df = relay_df.mapInArrow(
                partial(_relay_batches, next_span, width), PACKED_BLOCK_SCHEMA
            )
        return blocks_df

    def delivered(self, sent_df: DataFrame, width: int) -> GroupedData:
        """Relay blocks to their destination shards and group them by shard."""
        return group_by_shard(self.relayed(sent_df, width), self.n_shards)
