"""Tests for the query plan properties required to scale on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ridgecast import session
from ridgecast.operators import chunks, grid, patches, raster, regrid, skew
from ridgecast.operators.downscale import downscale
from ridgecast.operators.raster import Raster
from ridgecast.queries import (
    analytics,
    cells,
    downscaling,
    ingestion,
    monitoring,
    rasters,
    reading,
    terrain,
)
from tests.support import (
    assert_same_rows,
    chunk,
    get_query_plan,
    run_reference_sql,
    table,
)

JIT_LIMIT_BYTES = 8000


def create_lattice_df(spark, side_length):
    coord_exprs = f"id div {side_length} / 4 AS lat", f"id % {side_length} / 4 AS lon"
    run_exprs = "'Alpha' AS model", "TIMESTAMP_NTZ '2026' AS init_time", "0 AS step"
    return spark.range(side_length * side_length).selectExpr(
        *run_exprs, *coord_exprs, "float(1) AS t2"
    )


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "query",
    [
        downscaling.downscale,
        downscaling.unit_convert,
        cells.bbox_cells,
        terrain.terrain_fallback,
        rasters.tile_overlap,
        reading.point_forecast,
        monitoring.detect_gaps,
    ],
)
def test_queries_without_broadcast_use_equi_joins_and_match_reference_sql(
    spark, small_data_dir, without_broadcasts, query
):
    result_df = query(spark, small_data_dir)
    assert not re.search(
        "Broadcast|Cartesian|Python|Arrow|SinglePartition", get_query_plan(result_df)
    )
    assert_same_rows(result_df, run_reference_sql(query.__name__, small_data_dir))


@pytest.mark.parametrize(
    "query", [reading.hottest_cells, reading.strongest_shear, reading.city_forecast]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_data_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(query(spark, small_data_dir))
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data_dir):
    clip_plan = get_query_plan(ingestion.bbox_clip(spark, small_data_dir))
    assert "Or(GreaterThanOrEqual(lon,328.0),LessThanOrEqual(lon,0.0))" in clip_plan
    assert "GreaterThan(wind_shear_magnitude_ms,20.0)" in get_query_plan(
        reading.strongest_shear(spark, small_data_dir)
    )
    assert "t2:float" not in get_query_plan(
        downscaling.wind_correction(spark, small_data_dir)
    )
    assert "wind" not in get_query_plan(analytics.daily_mean(spark, small_data_dir))


def test_skewed_group_is_distributed_across_partitions(spark, without_broadcasts):
    skewed_df = spark.range(400_000).selectExpr(
        "id", "if(id < 10, id, 10) AS key", "sha2(string(id), 256) AS payload"
    )
    joined_df = skew.with_group_aggregates(skewed_df, ["key"], "id", greatest="max(id)")
    by_partition = joined_df.groupBy(F.spark_partition_id())
    partition_stats = by_partition.agg(
        F.count("payload"), F.max("greatest"), F.max("payload")
    ).collect()
    assert max(row[1] for row in partition_stats) < 400_000 / 3
    assert {row[2] for row in partition_stats} == {399_999}


@pytest.mark.parametrize(
    "interpolate",
    [
        regrid.bilinear,
        lambda nodes_df, cells_df: regrid.interpolate_gaussian(
            nodes_df, cells_df, "t2"
        ),
    ],
)
def test_skewed_grid_patch_is_distributed_across_partitions(
    spark, without_broadcasts, interpolate
):
    coord_exprs = "0.5 + id div 1000 * 7e-4 AS lat", "0.5 + id % 1000 * 7e-4 AS lon"
    targets_df = spark.range(1_000_000).selectExpr("id", *coord_exprs)
    partition_counts = (
        interpolate(create_lattice_df(spark, 12), targets_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("t2"))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts)
        == 1_000_000
        > 4 * max(row[1] for row in partition_counts)
    )


def test_skewed_raster_patch_is_distributed_across_partitions(
    spark, without_broadcasts, monkeypatch
):
    joined_dfs = []

    def spy_on_join(*args):
        joined_dfs.append(skew.join_crowded(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(raster, "join_crowded", spy_on_join)
    pixels_df = spark.range(256).selectExpr(
        "1 AS region_id", "int(id div 16) AS iy", "int(id % 16) AS ix", "1D AS elev"
    )
    targets_df = spark.range(1_000_000).selectExpr(
        "1 AS region_id", "id div 1000 * 2e-4 AS lat", "id % 1000 * 2e-4 AS lon"
    )
    Raster(session.checkpoint(pixels_df)).sample(targets_df)
    partition_counts = (
        joined_dfs[0].groupBy(F.spark_partition_id()).agg(F.count("slots")).collect()
    )
    assert (
        sum(row[1] for row in partition_counts)
        == 1_000_000
        > 4 * max(row[1] for row in partition_counts)
    )


def test_splitting_skewed_raster_patches_preserves_results(
    spark, small_data_dir, monkeypatch
):
    monkeypatch.setattr(raster, "CELLS_PER_PART", 3)
    assert_same_rows(
        terrain.raster_sample(spark, small_data_dir),
        run_reference_sql("raster_sample", small_data_dir),
    )


def test_patches_without_targets_are_not_built(spark):
    targets = regrid.Targets(
        regrid.locate(spark.range(1).selectExpr("3D AS lat", "5D AS lon"))
    )
    assert [
        row[:2]
        for row in regrid.build_node_patches(
            create_lattice_df(spark, 80), targets
        ).collect()
    ] == [(1, 2)]


def test_sparse_patches_deduplicate_points(spark):
    points_df = spark.range(100_000).selectExpr(
        "1 AS iy", "1 AS ix", "float('NaN') AS value"
    )
    (patch,) = patches.Tiling(3, after=1).sparse(points_df, [], ["value"]).collect()
    assert len(patch.points) == 1


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_explode_chunks_scales_partitions_with_value_count_and_splits_slabs(
    spark, monkeypatch
):
    monkeypatch.setattr(chunks, "NODES_PER_TASK", 100)
    southward_chunk = chunk(
        "a.nc", values=[*range(721 * 5)], lat0=90, dlat=-0.25, ny=721, nx=5
    )
    overlapping_chunk = chunk("a.nc", values=[1e4] * 40, ny=40, nx=1)
    nodes_df = chunks.explode_chunks(
        table(
            spark,
            "source_chunks",
            [southward_chunk, overlapping_chunk, overlapping_chunk],
        )
    )
    actual = nodes_df.selectExpr(
        "iy", "ix", "node_value", "spark_partition_id()"
    ).collect()
    expected = {(iy, ix): (720 - iy) * 5 + ix for iy in range(721) for ix in range(5)}
    expected |= {(iy, 0): 1e4 for iy in range(360, 400)}
    assert (
        len(actual) == len(expected) and {row[:2]: row[2] for row in actual} == expected
    )
    assert len({row[3] for row in actual}) > 20
