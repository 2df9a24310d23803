"""Tests of the Pfair schedule against a slot-by-slot simulation."""

import heapq
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from ridgecast.llm.deadlines import earliest_deadline_first
from ridgecast.llm.mixing import (
    WEIGHT_SCALE,
    mix_sources,
    schedule_sources,
    compute_temperature_weights,
)
from ridgecast.llm.queries import source_schedule
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    create_df,
    create_edge_case_corpus,
)
from tests.support import assert_same_rows, collect_by_key, get_query_plan


def create_sources_df(spark, sizes):
    names = [name for name, size in sizes.items() for _ in range(size)]
    return create_df(spark, "doc_id long, source string", list(enumerate(names)))


def simulate_edf_schedule(shares, block_counts):
    """Schedule released blocks earliest deadline first, stopping when the selected source is exhausted."""
    scheduled_counts, order = Counter(), []
    while True:
        released = [
            name
            for name, share in shares.items()
            if math.floor(scheduled_counts[name] / share) <= len(order)
        ]
        name = min(
            released,
            key=lambda name: (
                math.ceil((scheduled_counts[name] + 1) / shares[name]),
                name,
            ),
        )
        if scheduled_counts[name] == block_counts[name]:
            return order
        scheduled_counts[name] += 1
        order.append(name)


@pytest.mark.parametrize(
    ("weights", "block_rows"),
    [
        ({"a": 50} | dict.fromkeys("bcdefghijk", 5), 1),
        ({"a": 7, "b": 11, "c": 2, "d": 17}, 3),
    ],
)
def test_every_prefix_is_within_one_block_of_target_shares(spark, weights, block_rows):
    sizes = {name: 40 + 9 * weight for name, weight in weights.items()}
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    schedule = schedule_sources(create_sources_df(spark, sizes), weights, block_rows)
    rows = [row for _, row in sorted(collect_by_key(schedule, "position").items())]
    assert sorted(row.doc_id for row in rows) == list(range(sum(sizes.values())))
    assert all(row.release <= row.slot < row.deadline for row in rows)

    order = list({row.slot: row.source for row in rows if row.in_mix}.values())
    assert order == simulate_edf_schedule(
        shares, {name: math.ceil(size / block_rows) for name, size in sizes.items()}
    )
    for n_slots in range(len(order) + 1):
        assert all(
            abs(order[:n_slots].count(name) - share * n_slots) < 1
            for name, share in shares.items()
        )
    assert not any(
        operator in get_query_plan(schedule)
        for operator in ("Python", "Arrow", "SinglePartition", "Cartesian")
    )


def test_order_depends_on_seed_but_not_partitioning(spark):
    documents = create_sources_df(spark, {"a": 200, "b": 100})
    weights = {"a": 2, "b": 1}
    baseline = schedule_sources(documents, weights)
    assert_same_rows(baseline, schedule_sources(documents.repartition(5), weights))
    assert (
        baseline.exceptAll(schedule_sources(documents, weights, seed=1)).count() > 250
    )


def test_handles_unlisted_zero_weight_and_missing_sources(spark):
    documents = create_sources_df(spark, {"a": 4, "it's": 2, None: 2, "banned": 3})

    def count_mixed_rows(weights):
        return Counter(
            row.source
            for row in schedule_sources(documents, weights, 1).collect()
            if row.in_mix
        )

    assert count_mixed_rows({"a": 1, None: 1, "banned": 0}) == {
        "a": 4,
        "it's": 2,
        None: 2,
    }
    assert count_mixed_rows({"a": 1, "it's": 2}) == {"a": 1, "it's": 2}
    assert count_mixed_rows({"a": 1, "absent": 1}) == {"a": 1}
    assert count_mixed_rows({}) == {}
    with pytest.raises(ValueError):
        schedule_sources(documents, {"a": 0.5})


def test_temperature_weights_upweight_small_sources_up_to_max_boost(spark):
    documents = create_sources_df(
        spark,
        {"large": 8100, "medium": 1600, "small": 200}
        | {f"tiny{n}": 1 for n in range(100)},
    )
    sqrt_sum = 90 + 40 + math.sqrt(200) + 100
    expected = {"large": 90 / sqrt_sum, "medium": 40 / sqrt_sum, "small": 0.04} | {
        f"tiny{n}": 0.0002 for n in range(100)
    }
    actual = {
        source: weight / WEIGHT_SCALE
        for source, weight in compute_temperature_weights(
            documents, max_boost=2
        ).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-9)


def test_source_schedule_weights_skewed_sources_by_sqrt_of_size(spark, tmp_path):
    sizes = {"hot": 1800} | {f"small{n}": 2 for n in range(100)}
    create_sources_df(spark, sizes).write.parquet(f"{tmp_path}/documents.parquet")
    actual = dict(
        source_schedule(spark, str(tmp_path)).select("source", "weight").collect()
    )
    assert actual == pytest.approx(dict.fromkeys(sizes, 1 / 130) | {"hot": 30 / 130})


def test_many_small_sources_keep_their_shares_under_skew(spark):
    documents = create_sources_df(
        spark, {"hot": 4000} | {f"small{n}": 8 for n in range(1000)}
    )
    rows = schedule_sources(documents, compute_temperature_weights(documents)).collect()
    sqrt_sum = math.sqrt(4000) + 1000 * math.sqrt(8)
    assert len({row.position for row in rows}) == len(rows) == 12_000
    assert all(
        math.isclose(
            row.weight, math.sqrt(4000 if row.source == "hot" else 8) / sqrt_sum
        )
        for row in rows
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert all(
        row.weight * row.slot - 1 < row.block < row.weight * (row.slot + 1)
        for row in rows
    )
    assert sum(row.in_mix for row in rows if row.source != "hot") == 8000
    used_slots = {row.slot for row in rows if row.in_mix}
    assert used_slots == set(range(len(used_slots)))


def test_divide_and_conquer_edf_matches_sequential_simulation(spark):
    rng = random.Random(0)
    releases = [
        rng.choice([0, 4000, 8190, *rng.sample(range(20_000), 5)])
        for _ in range(12_000)
    ]
    jobs = sorted(
        (release, release + rng.randint(1, 9000), name)
        for name, release in enumerate(releases)
    )
    unreleased = jobs[::-1]
    ready_queue = []
    expected = {}
    for slot in range(32_000):
        while unreleased and unreleased[-1][0] <= slot:
            heapq.heappush(ready_queue, unreleased.pop()[1:])
        if ready_queue:
            expected[heapq.heappop(ready_queue)[1]] = slot
    actual = earliest_deadline_first(
        create_df(spark, "release long, deadline long, name long", jobs), "name"
    )
    assert sorted((row.name, row.slot) for row in actual.collect()) == sorted(
        expected.items()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    documents = create_edge_case_corpus(spark, "position", "stream")
    rows = mix_sources(documents, {None: 1}).collect()
    assert [(row.position, row.stream) for row in rows] == [
        (n, "mine") for n in range(len(EDGE_CASE_TEXTS) + 2)
    ]
    assert mix_sources(
        corpus(spark, []), compute_temperature_weights(corpus(spark, []))
    ).isEmpty()
