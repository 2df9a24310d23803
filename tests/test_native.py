"""Round-trip tests for reading real NetCDF and GeoTIFF files."""

from io import BytesIO

import numpy as np
import pytest

from ridgecast.operators import chunks, stored_arrays
from ridgecast.plans import decode
from ridgecast.session import get_task_count
from ridgecast.sources import native
from ridgecast.sources.geotiff import GeoTiff
from ridgecast.sources.listings import list_files
from ridgecast.sources.netcdf import open_variables
from tests.native_files import build_geotiff, build_netcdf, save
from tests.support import collect_by_key, get_query_plan

CUBE = np.arange(3 * 2 * 11 * 3, dtype=np.float32).reshape(3, 2, 11, 3)
PACKING_ATTRS = {
    "scale_factor": np.float64(0.5),
    "add_offset": np.float64(200),
    "_FillValue": np.int16(1),
}
VARIABLES = {
    "time": (("time",), np.arange(3, dtype=np.int32), {}),
    "level": (("level",), np.array([500, 850], np.int32), {}),
    "latitude": (("latitude",), 90 - np.arange(11) / 4, {}),
    "longitude": (("longitude",), np.array([-0.25, 0, 0.25]), {}),
    "T2": (
        ("time", "latitude", "longitude"),
        CUBE[:, 0].astype(np.int16),
        PACKING_ATTRS,
    ),
    "t": (("time", "level", "latitude", "longitude"), CUBE, {}),
    "msl": (("latitude", "longitude"), CUBE[0, 0], {}),
}


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("unlimited", [None, "time"])
def test_netcdf_variables_round_trip(version, unlimited):
    with open_variables(
        BytesIO(build_netcdf(VARIABLES, version, unlimited))
    ) as variables:
        for name, (dimensions, values, _) in VARIABLES.items():
            assert variables[name].dimensions == dimensions
            np.testing.assert_array_equal(variables[name][()], values)
        assert variables["T2"].attrs == PACKING_ATTRS


def test_parses_netcdf_specification_example():
    header_hex = "43444601 00000000 0000000a 00000001 00000003 64696d00 00000005 00000000 00000000 0000000b 00000001"
    variable_hex = "00000002 76780000 00000001 00000000 00000000 00000000 00000003 0000000c 00000050"
    content = bytes.fromhex(
        f"{header_hex} {variable_hex} 0003 0001 0004 0001 0005 8001"
    )
    with open_variables(BytesIO(content)) as variables:
        assert variables["vx"][()].tolist() == [3, 1, 4, 1, 5]


@pytest.mark.parametrize("order", "<>")
@pytest.mark.parametrize("tile", [None, 16])
@pytest.mark.parametrize(
    ("kind", "predictor"), [("int16", 1), ("int16", 2), ("float32", 1), ("float32", 3)]
)
def test_geotiff_windows_round_trip(order, tile, kind, predictor):
    elevations = np.random.default_rng(9).integers(-400, 8000, (37, 41)).astype(kind)
    elevations[20, 20] = -9999
    image = GeoTiff(
        BytesIO(
            build_geotiff(
                elevations, 47, 8, 0.5, order, tile, predictor, is_point=False
            )
        )
    )
    assert (image.north, image.west, image.height, image.width) == (46.75, 8.25, 37, 41)
    assert image.void == -9999
    np.testing.assert_array_equal(image.window(13, 17, 24, 24), elevations[13:, 17:])


def test_decodes_selected_forecast_slabs_into_chunks(spark, tmp_path):
    content = build_netcdf(VARIABLES, unlimited="time")
    # The last two files are deliberately corrupted for this test.
    for name, file_bytes in {
        "a b/good.nc": content,
        "cut.nc": content[:-9],
        "text.nc": b"hello",
    }.items():
        save(tmp_path / name, file_bytes)
    chunks_df, unreadable_df = native.decode_forecasts(
        list_files(spark, str(tmp_path)), chunks.selection_predicate(last_step=1)
    )
    assert set(collect_by_key(unreadable_df, "object_key")) == {"cut.nc", "text.nc"}
    nodes = collect_by_key(
        chunks.explode_chunks(chunks_df), "var_name", "level_hpa", "step", "lat", "lon"
    )
    assert len(nodes) == (2 + 2 + 1) * 11 * 3
    assert nodes["t2", None, 0, 90, 0].node_value is None
    for (step, row, column), value in np.ndenumerate(CUBE[:2, 1]):
        assert (
            nodes["t", 850, step, 90 - row / 4, (column - 1) / 4 % 360].node_value
            == value
        )


def test_splits_large_elevation_file_into_tiles_with_shared_edges(spark, tmp_path):
    elevations = np.arange(600 * 3, dtype=np.float32).reshape(600, 3)
    save(
        tmp_path / "backup/n47.tif",
        build_geotiff(elevations, 47, 8, 1 / 1024, tile=16, predictor=3),
    )
    tiles_df = native.decode_elevation(list_files(spark, str(tmp_path))).rows
    upper, lower = tiles_df.orderBy("ny", ascending=False).collect()
    assert (upper.provider, upper.max_lat, upper.min_lat, lower.max_lat) == (
        "backup",
        47,
        46.5,
        46.5,
    )
    assert (upper.posts, lower.posts) == (
        elevations[:513].ravel().tolist(),
        elevations[512:].ravel().tolist(),
    )
    assert upper.tile_id != lower.tile_id


def test_reports_selected_variables_with_unknown_dimensions(spark, tmp_path):
    ensemble_variables = {
        name: (("member", "latitude", "longitude"), CUBE[0], {})
        for name in ("u10", "u100")
    }
    save(tmp_path / "members.nc", build_netcdf(VARIABLES | ensemble_variables))
    save(tmp_path / "no_axes.nc", build_netcdf({"time": VARIABLES["time"]}))
    chunks_df, unreadable_df = native.decode_forecasts(
        list_files(spark, str(tmp_path)), chunks.selection_predicate()
    )
    errors = {
        key: row.problem
        for key, row in collect_by_key(unreadable_df, "object_key").items()
    }
    assert (
        "u10 has axes" in errors["members.nc"] and "no latitude" in errors["no_axes.nc"]
    )
    assert {row.var_name for row in chunks_df.collect()} == {"T2", "t", "msl"}


def test_unreadable_elevation_file_fails_job_unless_allowed(spark, tmp_path):
    dem_dir = tmp_path / "dem"
    content = build_geotiff(np.zeros((20, 20), np.float32), 47, 8, 0.5, predictor=3)
    save(dem_dir / "primary/good.tif", content)
    # Deliberately corrupt the header of big.tif and, further down, the pixel data of torn.tif.
    save(dem_dir / "primary/big.tif", b"II+\0" + content[4:])
    with pytest.raises(ValueError, match="primary/big.tif"):
        decode.decode_elevation_files(spark, str(dem_dir), str(tmp_path))
    assert (
        decode.decode_elevation_files(
            spark, str(dem_dir), str(tmp_path), allow_unreadable=True
        ).count()
        == 1
    )
    save(dem_dir / "primary/torn.tif", content[:8] + b"torn" + content[12:])
    with pytest.raises(Exception, match="values of .*primary/torn.tif"):
        decode.decode_elevation_files(
            spark, str(dem_dir), str(tmp_path), allow_unreadable=True
        )


def decode_test_forecasts(spark, source_dir, variables, **options):
    save(source_dir / "run.nc", build_netcdf(variables))
    return native.decode_forecasts(list_files(spark, str(source_dir)), **options)


def test_raw_values_are_scaled_masked_and_split_into_bands(spark, tmp_path):
    spatial_dims = ("latitude", "longitude")
    large_ints = CUBE[0, 0].astype(np.int32) + (1 << 30)
    fill_attrs = {"_FillValue": np.float32(0.1), "missing_value": np.float32(3.2)}
    extra_variables = {
        "q": (spatial_dims, CUBE[0, 0] / 10, fill_attrs),
        "z": (spatial_dims, large_ints, {"add_offset": np.float64(-(1 << 30))}),
    }
    bands = collect_by_key(
        decode_test_forecasts(spark, tmp_path, VARIABLES | extra_variables).rows,
        "var_name",
        "level_hpa",
        "step",
        "lat0",
    )
    assert len(bands) == 2 * (3 + 3 * 2 + 3)
    np.testing.assert_array_equal(
        bands["T2", None, 0, 90].node_values[:3], [200, np.nan, 201]
    )
    expected = {
        "q": np.where(np.isin(CUBE[0, 0], [1, 32]), np.nan, CUBE[0, 0] / 10),
        "z": CUBE[0, 0],
    }
    for name, values in expected.items():
        upper = bands[name, None, None, 90]
        lower = bands[name, None, None, 88]
        assert (upper.ny, lower.ny, lower.nx, lower.lon0, lower.dlat, lower.dlon) == (
            8,
            3,
            3,
            -0.25,
            -0.25,
            0.25,
        )
        np.testing.assert_array_equal(
            upper.node_values + lower.node_values, values.ravel()
        )


def test_supports_level_dimension_before_time(spark, tmp_path):
    transposed = {
        "t": (("level", "time", "latitude", "longitude"), CUBE.swapaxes(0, 1), {})
    }
    chunks_df = decode_test_forecasts(
        spark, tmp_path, VARIABLES | transposed, wanted="var_name = 't'"
    ).rows.filter("lat0 = 90")
    actual = {
        key: row.node_values
        for key, row in collect_by_key(chunks_df, "step", "level_hpa").items()
    }
    assert actual == {
        (step, (500, 850)[level_idx]): CUBE[step, level_idx, :8].ravel().tolist()
        for step, level_idx in np.ndindex(3, 2)
    }


@pytest.mark.parametrize(
    ("lons", "any_spacing", "dlon"),
    [
        ([1, 0.5, 0], True, -0.5),
        ([0, 0.5, 1], False, None),
        ([0, 0.4, 1], True, None),
        ([0, np.nan, 1], True, None),
    ],
)
def test_nodes_must_be_evenly_spaced(spark, tmp_path, lons, any_spacing, dlon):
    variables = VARIABLES | {"longitude": (("longitude",), np.array(lons, float), {})}
    chunks_df, unreadable_df = decode_test_forecasts(
        spark, tmp_path, variables, any_spacing=any_spacing
    )
    assert {row.dlon for row in chunks_df.collect()} == {dlon} - {None}
    assert ["degrees apart" in row.problem for row in unreadable_df.collect()] == (
        [] if dlon else [True]
    )


def test_single_file_is_read_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_arrays, "VALUES_PER_BUNDLE", CUBE[0, 0].size)
    chunks_df = decode_test_forecasts(spark, tmp_path, VARIABLES).rows
    assert (
        len(
            {
                partition_id
                for (partition_id,) in chunks_df.selectExpr(
                    "spark_partition_id()"
                ).collect()
            }
        )
        > 2
    )


@pytest.mark.parametrize(
    ("kind", "void"), [("int16", "-9999"), ("float32", "-3.4028234663852886e+38")]
)
def test_masks_nodata_and_skips_single_row_rasters(spark, tmp_path, kind, void):
    elevations = np.array([[5, float(void)], [7, 8]]).astype(kind)
    for name, values in {"square": elevations, "line": elevations[:1]}.items():
        save(
            tmp_path / f"primary/{name}.tif",
            build_geotiff(values, 47, 8, 0.5, void=void),
        )
    (tile,) = native.decode_elevation(list_files(spark, str(tmp_path))).rows.collect()
    np.testing.assert_array_equal(tile.posts, [5, np.nan, 7, 8])


def test_selected_slabs_of_variable_are_fetched_in_one_batch(
    spark, tmp_path, monkeypatch
):
    batch_counts, original_filled = [], native._filled
    monkeypatch.setattr(
        native,
        "_filled",
        lambda df, kind: batch_counts.append(df.count()) or original_filled(df, kind),
    )
    chunks_df = decode_test_forecasts(
        spark, tmp_path, VARIABLES, wanted="var_name = 't' AND step <> 1"
    ).rows.filter("lat0 = 88")
    actual = {
        key: row.node_values
        for key, row in collect_by_key(chunks_df, "step", "level_hpa").items()
    }
    assert actual == {
        (step, (500, 850)[level_idx]): CUBE[step, level_idx, 8:].ravel().tolist()
        for step in (0, 2)
        for level_idx in (0, 1)
    }
    assert batch_counts == [1]


def test_listing_of_many_small_files_is_coalesced(spark, tmp_path):
    num_tasks = get_task_count(spark.range(1))
    for i in range(100 * num_tasks):
        save(tmp_path / f"{i}.nc", b"x")
    listing_df = list_files(spark, str(tmp_path))
    assert (
        listing_df.count() == 100 * num_tasks
        and listing_df.rdd.getNumPartitions() <= num_tasks
    )
    assert "Coalesce" in get_query_plan(
        listing_df.select("object_key", "file_path").repartition(num_tasks, "file_path")
    )
