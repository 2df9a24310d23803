"""End-to-end tests for batch job arguments, reports and reruns."""

import json
import logging
import struct
from datetime import date

import pyarrow.parquet as pq
import pytest

from ridgecast.box import Box
from ridgecast.functions.times import lookback_days
from ridgecast.operators import catalog, runs
from ridgecast.plans import ingest, monitoring, terrain
from ridgecast.plans.request import Request, build_job_targets
from ridgecast.queries import monitoring as monitoring_queries
from ridgecast.queries.terrain import terrain_join
from ridgecast.sources.tables import Tables
from tests.native_files import save
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_cell_id,
    chunk,
    get_data_file_mtimes,
    create_minimal_tables,
    run_reference_sql,
    table,
)

CELL = make_cell_id(8, 0, 0)


@pytest.mark.parametrize(
    ("source", "known", "elev"),
    [
        ("cells", True, 50),
        ("auto", True, 50),
        ("auto", False, 700),
        ("raster", True, 700),
    ],
)
def test_job_targets_use_requested_box_and_terrain_source(spark, source, known, elev):
    tables = create_minimal_tables(
        spark,
        hex_cells=[
            {
                "h3_index": make_cell_id(8, 0, digit),
                "h3_res": 2,
                "lat": 0.1 + digit,
                "lon": 0.1,
            }
            for digit in (0, 1)
        ],
        cell_terrain=[{"h3_index": CELL, "h3_res": 2, "elev": 50}] * known,
        dem_tiles=[
            dict(
                tile_id=1,
                min_lat=0,
                max_lat=0.5,
                min_lon=0,
                max_lon=0.5,
                ny=2,
                nx=2,
                posts=[700] * 4,
            )
        ],
    )
    (target,) = build_job_targets(
        tables, Request((2,), Box(0, 0.2, 0, 0.2), source)
    ).collect()
    assert (target.h3_index, target.elev, target.z_ref) == (CELL, elev, elev)


def test_ingest_merges_overlapping_chunks_and_overwrites_existing_run(spark, tmp_path):
    key = "ALPH/2026040100.nc"
    chunks = [
        chunk(key, values=[1, 9, None, None], lon0=-0.25),
        chunk(key, "T2", [5, 5, float("nan"), None], lon0=-0.25),
        chunk(key, values=[4, 3], lat0=0.25, dlat=-0.25, nx=1, step=None),
        chunk(key, "u100"),
        chunk(key, step=21),
        chunk(key, "msl", None),
        chunk("X/2026040100.nc"),
    ]
    result = ingest.ingest_files(
        create_minimal_tables(spark, source_chunks=chunks * 2), str(tmp_path)
    )
    actual = {
        coords: row.t2
        for coords, row in collect_by_key(result.grid.read(), "lat", "lon").items()
    }
    assert actual == {(0, 359.75): 5, (0, 0): 9, (0.25, 359.75): None, (0.25, 0): 4}
    assert [(row.var_name, row.reason) for row in result.broken_chunks.collect()] == [
        ("msl", "no_values")
    ]
    assert result.refused_files.count() == 1

    rerun_result = ingest.ingest_files(
        create_minimal_tables(spark, source_chunks=[chunk(key, lat0=50)]), str(tmp_path)
    )
    assert {row.lat for row in rerun_result.grid.read().collect()} == {50, 50.25}
    assert_same_rows(
        Tables(spark, forecast_grid=rerun_result.grid.path)["forecast_grid"],
        rerun_result.grid.read(),
    )


def test_lists_unpublished_keys_oldest_first_from_filesystem(spark, tmp_path, caplog):
    timestamps = ["2026033123", "2026040100", "2026040118", "2026040223", "2026040300"]
    keys = [
        f"ALPH/{9 - i} x/A_{timestamp}_f000_f240_06.nc"
        for i, timestamp in enumerate(timestamps)
    ]
    for key in keys:
        (tmp_path / key).parent.mkdir(parents=True)
        (tmp_path / key).write_text("abc")
    tables = monitoring.with_store_listings(
        create_minimal_tables(spark), str(tmp_path), str(tmp_path / "no-output-yet")
    )
    assert (
        list(monitoring.iter_keys_to_publish(tables, date(2026, 4, 2), days=1))
        == keys[1:4]
    )
    manifest_df = runs.build_source_manifest(
        tables["source_listing"], tables["forecast_models"]
    )
    assert {row.size_bytes for row in manifest_df.collect()} == {3}
    with caplog.at_level(logging.INFO, "ridgecast"):
        assert not list(
            monitoring.iter_keys_to_publish(tables, date(2026, 4, 2), model="Beta")
        )
    assert "No gaps" in caplog.text


def test_listings_are_limited_to_lookback_window(spark, tmp_path):
    days = [date(2025, 12, 30), date(2025, 12, 31), date(2026, 1, 1)]
    keys_by_listing = {
        "source_listing": [f"ALPH/{day:%Y/%m%d}/a.nc" for day in days],
        "output_listing": [
            f"weather/model=Alpha/date={day}/hour=0/h3_res=5/data.parquet"
            for day in days
        ],
    }
    for key in (key for keys in keys_by_listing.values() for key in keys):
        save(tmp_path / key, b"abc")
    tables = monitoring.with_store_listings(
        create_minimal_tables(spark),
        str(tmp_path),
        str(tmp_path),
        lookback_days(days[2], 1),
    )
    for name, keys in keys_by_listing.items():
        assert sorted(collect_by_key(tables[name], "object_key")) == keys[1:]
        assert len(tables[name].inputFiles()) == 2


def test_catalog_is_stac_geoparquet(spark, data_dir, tmp_path):
    items_df = monitoring_queries.build_catalog(spark, data_dir, str(tmp_path))
    runs_df = items_df.selectExpr("model", "datetime AS init_time", "id", "size_bytes")
    assert_same_rows(runs_df, run_reference_sql("cataloged_runs", data_dir))
    (catalog_path,) = get_data_file_mtimes(tmp_path)
    assert catalog_path == "weather/catalog.parquet"
    catalog_file = pq.ParquetFile(tmp_path / catalog_path)
    assert (
        json.loads(catalog_file.metadata.metadata[b"geo"])["columns"]["geometry"][
            "encoding"
        ]
        == "WKB"
    )
    assert list(
        json.loads(catalog_file.metadata.metadata[b"stac-geoparquet"])["collections"]
    ) == ["downscaled-forecasts"]
    rows = catalog_file.read().to_pylist()
    assert len(rows[0]) == 14 and rows == sorted(rows, key=lambda row: row["datetime"])
    assert struct.unpack_from("<BIII2d", rows[0]["geometry"]) == (1, 3, 1, 5, -180, -90)
    links = {
        (row["id"], asset): link["href"]
        for row in rows
        for asset, link in json.loads(row["assets"]).items()
    }
    assert links == {
        (row["id"], row["asset"]): row["href"]
        for row in run_reference_sql("catalog_assets", data_dir).to_pylist()
    }

    assert monitoring_queries.build_catalog(
        spark, data_dir, str(tmp_path), as_of=date(1999, 1, 1)
    ).isEmpty()
    assert monitoring.read_catalog(spark, str(tmp_path)).count() == len(rows)


def test_empty_prefix_adds_no_double_slash_to_asset_links(spark):
    processed_df = table(
        spark, "id string, model string, init_time timestamp_ntz", [{"id": "x"}]
    )
    links = collect_by_key(
        catalog.build_asset_links(
            processed_df, catalog.Site("b", "", "s.example", "p.example")
        ),
        "asset",
    )
    assert (
        links["h3_res1_proxy"].href
        == "https://p.example/weather/model=Alpha/date=2026-04-01/hour=0/h3_res=1/"
    )
    assert all(link.href.count("//") == 1 for link in links.values())


def test_unreadable_cell_terrain_falls_back_to_raster(
    spark, small_data_dir, tmp_path, caplog
):
    (tmp_path / "damaged.parquet").write_text("deliberately damaged for this test")
    for name in ("damaged.parquet", "absent.parquet"):
        levels_df = terrain.RegionTerrain(
            Tables(spark, small_data_dir, cell_terrain=str(tmp_path / name))
        ).levels
        assert {row.terrain_source for row in levels_df.collect()} == {"raster"}
    assert caplog.text.count("The cell terrain cannot be read") == 2


def test_downstream_jobs_reuse_precomputed_terrain(spark, small_data_dir, tmp_path):
    tables = Tables(spark, small_data_dir)
    precomputed_df = terrain.precompute_cell_terrain(tables, str(tmp_path))
    assert precomputed_df.dtypes == tables["cell_terrain"].dtypes
    assert (tmp_path / "h3_res=5").is_dir()
    joined_df = terrain_join(spark, small_data_dir, str(tmp_path))
    assert (
        joined_df.filter("matched AND h3_res > 0").count() == precomputed_df.count() > 0
    )


def test_build_rasters_reports_invalid_tiles_and_uncovered_regions(spark, tmp_path):
    boxes = [
        {"min_lat": lat, "max_lat": lat + 0.5, "min_lon": 0, "max_lon": 0.5}
        for lat in (0, 10)
    ]
    tiles = [
        box | {"tile_id": n, "ny": 2, "nx": 2, "posts": [5] * (4 - n)}
        for n, box in enumerate(boxes)
    ]
    tables = create_minimal_tables(
        spark,
        dem_tiles=tiles,
        job_regions=[box | {"region_id": n} for n, box in enumerate(boxes)],
    )
    result = terrain.build_rasters(tables, str(tmp_path))
    assert {(row.region_id, *row[3:]) for row in result.rasters.collect()} == {
        (0, 5, 0, 180, 0, 0)
    }
    assert [row.tile_id for row in result.broken_tiles.collect()] == [1]
    assert [row.region_id for row in result.uncovered_regions.collect()] == [1]
