"""Tests for publishing regions and bounding boxes: per-region cells, terrain and reruns."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from ridgecast.operators import chunks, cover
from ridgecast.plans import terrain
from ridgecast.plans.request import Request, build_job_targets
from ridgecast.sources.rasters import RasterStore
from tests.support import (
    collect_by_key,
    chunk,
    get_data_file_mtimes,
    create_minimal_tables,
    table,
)

OBJECT_KEY = "ALPH/2026040100.nc"
# Elevation increases eastwards by 1000 m per degree.
RAMP_TILE = dict(
    tile_id=1,
    min_lat=0,
    max_lat=0.5,
    min_lon=0,
    max_lon=0.5,
    ny=2,
    nx=2,
    posts=[0, 500, 0, 500],
)


def make_region(region_id, min_lat=0.0, max_lat=0.2, resolutions=(2,)):
    return dict(
        region_id=region_id,
        min_lat=min_lat,
        max_lat=max_lat,
        min_lon=0.05,
        max_lon=0.2,
        resolutions=resolutions,
    )


def read_stored_resolutions(root):
    """Return a sorted list of (region_id, day, resolution) per row, read directly from the data files."""
    records = []
    for name in get_data_file_mtimes(root):
        day, res = map(int, re.search(r"-(\d+)/hour=0/h3_res=(\d+)", name).groups())
        records += [
            (region_id, day, res)
            for region_id in pq.ParquetFile(root / name).read()["region_id"].to_pylist()
        ]
    return sorted(records)


def test_automatic_raster_step_is_not_rounded(spark):
    (target,) = build_job_targets(
        create_minimal_tables(spark, dem_tiles=[RAMP_TILE]),
        Request((2,), terrain_source="raster"),
    ).collect()
    # The global raster step is 0.18 degrees, so the ramp has pixels at elevations of 0, 180 and 360 m.
    assert (target.elev, target.z_ref) == pytest.approx((100, 180))


def test_chunks_far_from_all_bounding_boxes_are_pruned(spark):
    band = chunk(OBJECT_KEY, values=[280] * 1440, ny=1, nx=1440, lon0=-180)
    tables = create_minimal_tables(
        spark,
        source_chunks=[band, chunk(OBJECT_KEY, lat0=40)],
        job_regions=[make_region(1)],
    )
    chunks_df = tables["source_chunks"]
    models_df = tables["forecast_models"]
    files_df = chunks.accepted(chunks.get_file_statuses(chunks_df, models_df))
    nodes_df = chunks.to_grid(
        chunks_df, files_df, models_df, boxes=tables["job_regions"]
    )
    assert sorted((row.lat, (row.lon + 2) % 360) for row in nodes_df.collect()) == [
        (0, n / 4) for n in range(24)
    ]


def test_stored_rasters_keep_their_resolution_and_are_overwritten_per_region(
    spark, tmp_path
):
    def build_region_rasters(regions, tile, pixels_per_degree):
        terrain.build_rasters(
            create_minimal_tables(spark, job_regions=regions, dem_tiles=[tile]),
            str(tmp_path),
            pixels_per_degree,
        )

    build_region_rasters(
        [make_region(1), make_region(2), make_region(3)], RAMP_TILE, 50
    )
    build_region_rasters(
        [make_region(2), make_region(3, 60, 61)],
        RAMP_TILE | {"posts": [0, 1000, 0, 1000]},
        37.5,
    )
    points_df = spark.range(1, 4).selectExpr(
        "id AS region_id", "0.1D AS lat", "0.11D AS lon"
    )
    samples = collect_by_key(
        RasterStore(spark, f"{tmp_path}/rasters").read().sample(points_df), "region_id"
    )
    assert [samples[region_id].elev for region_id in (1, 2, 3)] == [
        pytest.approx(110),
        pytest.approx(220),
        None,
    ]
    assert [samples[region_id].slope for region_id in (1, 2)] == pytest.approx(
        [0.5147, 1.0293], abs=1e-4
    )
