"""Compare patches built from array slices with patches built from exploded node rows."""

import math
import random
import re

import pytest

from ridgecast.operators import chunks, regrid, slices
from ridgecast.schema import VARIABLES
from ridgecast.sources.tables import Tables
from tests.support import assert_same_rows, chunk, get_query_plan, create_minimal_tables

OBJECT_KEY = "ALPH/2026040100.nc"


def get_array_and_row_grids(tables):
    """Return the source data as both an ArrayGrid and a DataFrame of exploded grid rows."""
    chunks_df = tables["source_chunks"]
    models_df = tables["forecast_models"]
    files_df = chunks.accepted(chunks.get_file_statuses(chunks_df, models_df))
    valid_chunks_df = chunks.select_valid_chunks(
        chunks_df, files_df, models_df, chunks.ChunkSelection()
    )
    return regrid.ArrayGrid(valid_chunks_df, VARIABLES), chunks.to_grid(
        chunks_df, files_df, models_df
    )


def make_cells(points):
    return [
        {"h3_index": cell_id, "lat": lat, "lon": lon}
        for cell_id, (lat, lon) in enumerate(points)
    ]


def test_array_grid_matches_row_grid_for_any_chunk_shape_direction_and_overlap(spark):
    rng, source_chunks = random.Random(5), []
    for _ in range(150):
        shape = {
            "ny": rng.randint(1, 20),
            "nx": rng.randint(1, 20),
            "step": rng.choice([None, 0, 1]),
        }
        origin = {
            "lat0": rng.randint(-20, 20) / 4,
            "lon0": rng.randint(-20, 20) / 4 + rng.choice([0, 360]),
        }
        directions = {
            "dlat": rng.choice([0.25, -0.25]),
            "dlon": rng.choice([0.25, -0.25]),
        }
        values = rng.choices([None, math.nan, *range(60)], k=shape["ny"] * shape["nx"])
        var_name = rng.choice(["t2", "T2", "msl", "u10"])
        source_chunks += [
            chunk(OBJECT_KEY, var_name, values, **shape, **origin, **directions)
        ] * rng.randint(1, 2)
    points = [(rng.uniform(-11, 11), rng.uniform(-11, 11)) for _ in range(1500)] + [
        (0, 0),
        (2, -2),
        (-0.25, 2),
    ]
    tables = create_minimal_tables(
        spark, source_chunks=source_chunks, hex_cells=make_cells(points)
    )
    actual, expected = (
        regrid.bilinear(grid, tables["hex_cells"]).toArrow()
        for grid in get_array_and_row_grids(tables)
    )
    assert 1000 < len(expected) < 2 * len(points)
    assert_same_rows(actual, expected)


def test_patch_halos_handle_chunk_boundaries_longitude_wraparound_and_pole(spark):
    rows = [
        chunk(OBJECT_KEY, values=[lat] * 1439 + [lat + 8], lat0=lat, ny=1, nx=1440)
        for lat in (1.75, 2, 89.75, 90)
    ]
    tables = create_minimal_tables(
        spark,
        source_chunks=rows,
        hex_cells=make_cells([(1.875, 1.9), (1.875, -0.125), (90, 180)]),
    )
    result_df = regrid.bilinear(
        get_array_and_row_grids(tables)[0], tables["hex_cells"]
    ).orderBy("h3_index")
    assert [row.t2 for row in result_df.collect()] == pytest.approx([1.875, 5.875, 90])


def test_patches_are_built_with_one_shuffle_and_no_per_node_collect_set(
    spark, small_data_dir
):
    tables = Tables(spark, small_data_dir)
    array_grid = get_array_and_row_grids(tables)[0]
    node_grid = regrid.NodeGrid(tables["forecast_grid"])
    targets = node_grid.locate(tables["hex_cells"])
    array_plan, node_plan = (
        get_query_plan(grid.patches(targets), "simple")
        for grid in (array_grid, node_grid)
    )
    assert array_plan.count("Exchange hash") == node_plan.count("Exchange hash") == 1
    assert "collect_set" not in node_plan and not re.search("Python|Arrow", array_plan)


def test_node_grid_patches_deduplicate_nodes(spark, monkeypatch):
    monkeypatch.setattr(slices, "_POOL_NODES", 1)
    tables = create_minimal_tables(
        spark, forecast_grid=[{"lat": 0.25, "lon": 0.25, "t2": 3}] * 20_000
    )
    node_grid = regrid.NodeGrid(tables["forecast_grid"])
    assert node_grid.patches(node_grid.locate(tables["hex_cells"])).select(
        "nodes", "t2"
    ).collect() == [(1, [3])]


def test_array_grid_builds_patches_only_for_selected_runs(spark):
    tables = create_minimal_tables(
        spark, source_chunks=[chunk(OBJECT_KEY), chunk("ALPH/2026040200.nc")]
    )
    array_grid = get_array_and_row_grids(tables)[0]
    filtered_grid, targets = array_grid.only(
        "init_time > '2026-04-01 00:00:00'", array_grid.locate(tables["hex_cells"])
    )
    assert [row.init_time.day for row in filtered_grid.patches(targets).collect()] == [
        2
    ]
