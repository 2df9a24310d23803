"""Tests that region jobs compute each row in the task that writes it and leave no intermediate data behind."""

import math
import re
from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from ridgecast.functions import derive
from ridgecast.operators import cells, lots
from ridgecast.operators.downscale import downscale
from ridgecast.schema import RUN_STEP_KEY
from ridgecast.session import CheckpointScope, checkpoint, get_shared_dir
from tests.support import make_cell_id, table

BOX = {"min_lat": 0, "max_lat": 3, "min_lon": 0, "max_lon": 3, "resolutions": [5]}
RUNS, STEPS = 3, 7
ROWS_PER_REGION = RUNS * STEPS * sum(7**level for level in range(5))


def create_scattered_cells(spark):
    """Return 2401 descendants of one cell, with synthetic centres on both sides of patch boundaries."""
    ancestor_df = spark.range(1).selectExpr(
        f"{make_cell_id(8, 1)}L AS h3_index", "1 AS h3_res"
    )
    centre_exprs = (
        f"1.5D + pmod(hash(h3_index, '{axis}'), 997) / 1e3 AS {axis}"
        for axis in ("lat", "lon")
    )
    return cells.explode_descendants(ancestor_df, 4).selectExpr(
        "h3_index", "h3_res", *centre_exprs
    )


def create_noisy_grid(spark):
    steps = [
        {"init_time": datetime(2026, 4, 1 + run), "step": step}
        for run in range(RUNS)
        for step in range(STEPS)
    ]
    nodes = [
        step | {"lat": y / 4, "lon": x / 4}
        for step in steps
        for y in range(5, 12)
        for x in range(5, 12)
    ]
    noise_template = (
        "float(250 + pmod(hash(init_time, step, lat, lon, '{}'), 9973) / 331)"
    )
    value_exprs = {
        name: noise_template.format(name)
        for name in ("t2", "t", "u10", "v10", "u", "v", "q")
    }
    return derive(table(spark, "forecast_grid", nodes), **value_exprs)


def get_checkpoint_sizes(spark):
    files = Path(urlsplit(get_shared_dir(spark)).path).glob("rdd-*/part-*")
    return {path: size_of(path) for path in files}


def size_of(path):
    try:
        return path.stat().st_size
    except FileNotFoundError:
        return 0


def test_checkpoint_scope_removes_only_its_own_checkpoints(spark):
    unscoped_df = checkpoint(spark.range(5))
    paths_before = get_checkpoint_sizes(spark).keys()
    with CheckpointScope() as scope:
        first_df = scope.keep(unscoped_df.repartition(3))
        second_df = scope.keep_only(first_df.repartition(2))
        assert (
            len(get_checkpoint_sizes(spark).keys() - paths_before) == 2
            and second_df.count() == 5
        )
    assert (
        not get_checkpoint_sizes(spark).keys() - paths_before
        and unscoped_df.count() == 5
    )


def force_one_run_per_batch(spark, monkeypatch):
    """Reduce the task size so that one run of the scattered cells fills two waves of tasks."""
    monkeypatch.setattr(
        lots,
        "ROWS_PER_TASK",
        math.ceil(7**4 * STEPS / 2 / spark.sparkContext.defaultParallelism),
    )
    monkeypatch.setattr(lots, "LEAST_CELLS_PER_LOT", 1)


def track_scratch_bytes(spark, monkeypatch):
    """Return a list that records the total bytes in scoped checkpoints each time one is created."""
    original_keep = CheckpointScope.keep
    created_paths = set()
    byte_totals = []

    def keep_and_record_size(scope, df):
        paths_before = get_checkpoint_sizes(spark).keys()
        checkpointed_df = original_keep(scope, df)
        created_paths.update(get_checkpoint_sizes(spark).keys() - paths_before)
        byte_totals.append(sum(map(size_of, created_paths)))
        return checkpointed_df

    monkeypatch.setattr(CheckpointScope, "keep", keep_and_record_size)
    return byte_totals


@pytest.mark.parametrize("wanted, expected", [(0, 1), (1, 1), (4, 4), (1000, 12)])
def test_each_run_is_assigned_to_exactly_one_batch(spark, wanted, expected):
    init_times = [
        datetime(2026, 4, 5, 2, 30),
        datetime(2026, 9, 27, 2, 30),
        datetime(2026, 9, 27, 2, 30, 0, 1),
    ]
    runs = [
        {"model": model, "init_time": init_time}
        for model in ("", "Zeta", "fern's ${x}", "Ärm")
        for init_time in init_times
    ]
    steps_df = table(
        spark,
        "forecast_grid",
        [run | {"step": step} for run in runs for step in (0, 1)],
    ).select(*RUN_STEP_KEY)
    rows_per_batch = (
        lots.WAVES_PER_BATCH
        * spark.sparkContext.defaultParallelism
        * lots.ROWS_PER_TASK
    )
    batches = lots.plan_batches(steps_df, wanted * rows_per_batch // steps_df.count())
    rows_by_batch = [steps_df.filter(batch.runs).collect() for batch in batches]
    assert (
        [batch.steps for batch in batches]
        == [*map(len, rows_by_batch)]
        == [24 // expected] * expected
    )
    assert sorted(row for rows in rows_by_batch for row in rows) == sorted(
        steps_df.collect()
    )
