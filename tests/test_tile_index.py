"""Tests for the elevation tile index, which limits a job's reads to the files covering its region."""

import os
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from ridgecast.box import Box
from ridgecast.operators import mosaic, regions
from ridgecast.plans.request import Request, build_job_targets
from ridgecast.sources.tile_index import GeoTiffIndex, TileTableIndex, store_tiles
from tests.native_files import build_geotiff, save
from tests.support import assert_same_rows, create_minimal_tables, table


def build_flat_geotiff(elevation, north, west, posts=5):
    """Build a GeoTIFF covering one square degree at a constant elevation."""
    return build_geotiff(
        np.full((posts, posts), elevation, np.float32), north, west, 1 / (posts - 1)
    )


def corrupt_file(path):
    """Overwrite a file with zeros, preserving its size and mtime so it looks unchanged in a listing."""
    original_stat = path.stat()
    path.write_bytes(b"\0" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_job_reads_only_tiles_in_requested_region(spark, tmp_path):
    for north, west in product(range(3), repeat=2):
        save(
            tmp_path / f"dem/primary/{north}_{west}.tif",
            build_flat_geotiff(100 * north + west, north, west, 1025),
        )
    GeoTiffIndex(spark, f"{tmp_path}/dem", f"{tmp_path}/index").refresh()
    for path in (tmp_path / "dem/primary").iterdir():
        if path.stem != "1_0":
            corrupt_file(path)

    index = GeoTiffIndex(spark, f"{tmp_path}/dem", f"{tmp_path}/index")
    index.refresh()
    request = Request(
        (2,), Box(0.08, 0.12, 0.08, 0.12), "raster", raster_points_per_degree=100
    )
    assert (index.entries().count(), index.tiles(request.as_region(spark)).count()) == (
        36,
        1,
    )
    assert build_job_targets(
        create_minimal_tables(spark).with_tile_source(index.tiles), request
    ).first().elev == pytest.approx(100)


def test_refresh_handles_new_changed_removed_and_unreadable_files(spark, tmp_path):
    index = GeoTiffIndex(spark, f"{tmp_path}/dem", f"{tmp_path}/index")
    source_dir = tmp_path / "dem/primary"
    with pytest.raises(FileNotFoundError):
        index.refresh()
    for west, name in enumerate(["kept", "changed", "removed"]):
        save(source_dir / f"{name}.tif", build_flat_geotiff(1, 1, west))
    index.refresh()
    save(source_dir / "changed.tif", build_flat_geotiff(2, 1, 10, posts=9))
    save(source_dir / "new.tif", build_flat_geotiff(3, 1, 20))
    save(source_dir / "torn.tif", b"deliberately damaged for this test")
    (source_dir / "removed.tif").unlink()
    index.refresh()
    assert sorted((row.min_lon, row.posts[0]) for row in index.tiles().collect()) == [
        (0, 1),
        (10, 2),
        (20, 3),
    ]
    assert [row.object_key for row in index.unreadable().collect()] == [
        "primary/torn.tif"
    ]


def test_tile_table_index_prunes_files_outside_region(spark, tmp_path):
    bounds_columns = ("min_lat", "max_lat", "min_lon", "max_lon")
    rows = [
        dict(
            zip(bounds_columns, (y, y + 1, x, x + 1)),
            tile_id=20 * y + x,
            ny=2,
            nx=2,
            posts=[y, x, 0, 1],
        )
        for y, x in product(range(12), repeat=2)
    ]
    tiles_df = table(spark, "dem_tiles", rows)
    region_df = regions.create_single_region(spark, Box(4.9, 5.1, 6.9, 7.1), [5])
    store_tiles(tiles_df, f"{tmp_path}/tiles", tiles_per_file=4)
    index = TileTableIndex(spark, f"{tmp_path}/tiles", f"{tmp_path}/index")
    index.refresh()
    files = list((tmp_path / "tiles").glob("*.parquet"))
    files_outside_region = [
        path
        for path in files
        if not {86, 87, 106, 107} & set(pq.read_table(path)["tile_id"].to_pylist())
    ]
    assert len(files_outside_region) == len(files) - 1 == 35
    for path in files_outside_region:
        corrupt_file(path)
    assert_same_rows(
        mosaic.build_region_pixels(region_df, index.tiles(region_df)),
        mosaic.build_region_pixels(region_df, tiles_df),
    )
