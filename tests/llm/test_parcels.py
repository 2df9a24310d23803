"""Tests that shuffle routing delivers every element to its shard, with a block count that scales with the data."""

import numpy as np
import pytest

from ridgecast.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    ShuffleRouter,
    partition_into_blocks,
    pack_columns,
    unpack_columns,
)
from ridgecast.session import ship_package

ROWS_PER_SENDER = 500


def relayed(spark, router):
    """Run an all-to-all shuffle with one input partition per shard and collect the blocks from the final hop."""
    ship_package(spark)

    def route_batches(batches):
        for batch in batches:
            ids = np.asarray(batch["id"])
            yield from router.send(ids % router.n_shards, [ids, -ids]).to_batches()

    ids_df = spark.range(0, ROWS_PER_SENDER * router.n_shards, 1, router.n_shards)
    return router.relayed(
        ids_df.mapInArrow(route_batches, PACKED_BLOCK_SCHEMA), 2
    ).collect()


@pytest.mark.parametrize(
    ("n_shards", "fan_out", "hops"), [(4, 4, 1), (14, 4, 2), (23, 3, 3)]
)
def test_delivers_each_element_exactly_once_with_bounded_block_count(
    spark, n_shards, fan_out, hops
):
    router = ShuffleRouter(n_shards, fan_out)
    blocks = relayed(spark, router)
    assert len(router.spans) == hops and len(blocks) <= (n_shards + fan_out) * fan_out
    actual = [
        (value, negated, shard)
        for shard, block in blocks
        for value, negated in unpack_columns(block, 2).T.tolist()
    ]
    assert sorted(actual) == [
        (value, -value, value % n_shards) for value in range(ROWS_PER_SENDER * n_shards)
    ]


def test_ten_million_shards_require_three_hops():
    assert ShuffleRouter(10_000_000).spans == [216**2, 216, 1]
    with pytest.raises(ValueError, match="two ways"):
        ShuffleRouter(8, fan_out=1)


def test_empty_input_yields_no_blocks():
    empty = np.empty(0, np.int64)
    assert len(partition_into_blocks(empty, [empty])) == 0


@pytest.mark.parametrize("length", [0, 1, 1000])
def test_pack_unpack_round_trip_is_bit_exact(length):
    columns = (
        np.random.default_rng(0).integers(-(1 << 63), (1 << 63) - 1, (length, 2)).T
    )
    np.testing.assert_array_equal(
        unpack_columns(pack_columns([columns[0], columns[1].view(float)]), 2), columns
    )
