"""Compare raster stencils, void filling and rain areas with brute-force, in-memory implementations."""

import math

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from ridgecast.operators import mosaic
from ridgecast.operators.rain_areas import find_rain_areas
from ridgecast.operators.raster import Raster
from ridgecast.operators.void_fill import fill_voids
from tests.support import collect_by_key, table

NEIGHBOUR_OFFSETS = ((1, 0), (-1, 0), (0, 1), (0, -1))


def create_pixels_df(spark, pixels):
    return table(
        spark,
        "dem_pixels",
        [{"iy": iy, "ix": ix, "elev": elev} for (iy, ix), elev in pixels.items()] * 2,
    )


def test_stencils_match_numpy_across_patch_boundaries(spark):
    elev = np.random.default_rng(3).integers(-50, 3000, (37, 41)).astype(float)
    elev[20, 7] = np.nan
    min_iy = 2555
    min_ix = -19
    pixel_height_m = 111320 / 64
    gy, gx = np.gradient(
        elev,
        pixel_height_m,
        pixel_height_m * math.cos(math.radians((min_iy + 18) / 64)),
    )
    windows_3x3, windows_5x5 = (
        sliding_window_view(np.pad(elev, radius, "edge"), (2 * radius + 1,) * 2)
        for radius in (1, 2)
    )
    expected = {
        "slope": np.degrees(np.arctan(np.hypot(gx, gy))),
        "aspect": (np.degrees(np.arctan2(gx, gy)) + 180) % 360,
        "tri": np.sqrt(((windows_3x3 - elev[..., None, None]) ** 2).mean(axis=(2, 3))),
        "tpi": elev - windows_5x5.mean(axis=(2, 3)),
    }
    pixels = {
        (min_iy + row, min_ix + column): value
        for (row, column), value in np.ndenumerate(elev)
    }
    actual = (
        Raster(create_pixels_df(spark, pixels)).terrain().orderBy("iy", "ix").toArrow()
    )
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name].to_numpy(), values.ravel(), atol=1e-9, err_msg=name
        )


def test_gradient_skips_missing_neighbours_but_propagates_nulls(spark):
    raster = Raster(
        create_pixels_df(
            spark,
            {(0, 0): 0, (0, 1): 10, (0, 3): 5, (0, 5): 1, (0, 6): 2, (0, 7): None},
        )
    )
    actual = {
        ix: row.gx for ix, row in collect_by_key(raster.terrain(["gx"]), "ix").items()
    }
    unit_gradient = 64 / 111320
    assert actual == pytest.approx(
        {
            0: 10 * unit_gradient,
            1: 10 * unit_gradient,
            3: None,
            5: unit_gradient,
            6: None,
            7: None,
        }
    )


def test_sampling_requires_all_four_corners(spark):
    raster = Raster(
        create_pixels_df(spark, {(-1, 15): 0, (-1, 16): 20, (0, 15): 10, (0, 16): 30})
    )
    points = [(-0.75, 15.5), (0, 15.5), (500, 500)]
    rows = [
        {"h3_index": cell_id, "lat": y / 64, "lon": x / 64}
        for cell_id, (y, x) in enumerate(points)
    ]
    cells_df = table(
        spark, "region_id bigint, h3_index bigint, lat double, lon double", rows
    )
    assert [
        row.elev
        for row in raster.sample(cells_df, ["elev"]).orderBy("h3_index").collect()
    ] == [12.5, None, None]


def test_backup_provider_only_fills_voids(spark):
    footprint = {
        "min_lat": 0,
        "max_lat": 0.5,
        "min_lon": 0,
        "max_lon": 0.5,
        "ny": 2,
        "nx": 3,
    }
    tiles = [
        footprint | {"tile_id": 1, "provider": "backup", "posts": [7] * 6},
        footprint | {"tile_id": 2, "posts": [1] * 5},
        footprint | {"tile_id": 3, "posts": [3, 3, None] * 2},
    ]
    points = mosaic.build_mosaic(table(spark, "dem_tiles", tiles)).collect()
    assert len(points) == 26 * 26
    assert {(row.ix < 13, row.elev, row.tile_id) for row in points} == {
        (True, 3, 3),
        (False, 7, 1),
    }


@pytest.mark.parametrize("rounds_per_pass", [4, 32])
def test_void_filling_matches_iterative_reference(spark, rounds_per_pass):
    rng = np.random.default_rng(4)
    pixels = {
        (iy, ix): (
            None
            if max(abs(iy), abs(ix)) < 13 or rng.random() < 0.2
            else float(rng.integers(900))
        )
        for iy in range(-20, 20)
        for ix in range(-20, 20)
        if rng.random() < 0.85
    } | {(100, 100): None, (100, 101): None}
    expected = {
        coords: (elev, None if elev is None else 0) for coords, elev in pixels.items()
    }
    for fill_round in range(1, 100):
        known = {
            coords: elev for coords, (elev, _) in expected.items() if elev is not None
        }
        for iy, ix in pixels.keys() - known.keys():
            if neighbours := [
                known[iy + dy, ix + dx]
                for dy, dx in NEIGHBOUR_OFFSETS
                if (iy + dy, ix + dx) in known
            ]:
                expected[iy, ix] = (sum(neighbours) / len(neighbours), fill_round)
    actual = collect_by_key(
        fill_voids(create_pixels_df(spark, pixels), rounds_per_pass), "iy", "ix"
    )
    assert {
        coords: (pytest.approx(row.elev), row.fill_round)
        for coords, row in actual.items()
    } == expected


def test_rain_areas_match_flood_fill(spark):
    rng = np.random.default_rng(5)
    wet_nodes = {
        (iy, ix % 1440)
        for iy in range(-40, 40)
        for ix in range(-50, 50)
        if rng.random() < 0.59
    }
    wet_nodes |= {(200, ix) for ix in range(1440)} | {
        (360, 0),
        (360, 720),
        (-360, 1439),
        (-360, 0),
    }
    rain_by_node = {node: int(rng.integers(1, 64)) / 512 for node in wet_nodes}
    expected = {}
    for seed_node in sorted(wet_nodes):
        component = [seed_node] if seed_node in wet_nodes else []
        wet_nodes -= {seed_node}
        for iy, ix in component:
            neighbours = wet_nodes & {
                (iy + dy, (ix + dx) % 1440) for dy, dx in NEIGHBOUR_OFFSETS
            }
            wet_nodes -= neighbours
            component.extend(neighbours)
        if amounts_mm := [1000 * rain_by_node[node] for node in component]:
            expected[seed_node[0] / 4, seed_node[1] / 4] = (
                len(component),
                pytest.approx(np.mean(amounts_mm)),
                max(amounts_mm),
            )
    rain_by_node |= {(201, 5): math.nan, (201, 6): None, (201, 7): 0.0009}
    grid_df = table(
        spark,
        "forecast_grid",
        [
            {"lat": y / 4, "lon": x / 4, "apcp": apcp}
            for (y, x), apcp in rain_by_node.items()
        ]
        * 2,
    )
    assert {
        coords: row[-3:]
        for coords, row in collect_by_key(
            find_rain_areas(grid_df), "lat", "lon"
        ).items()
    } == expected
