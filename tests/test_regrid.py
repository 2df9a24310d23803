"""Tests for interpolation at the longitude wraparound, at the pole and around missing nodes."""

import math
from itertools import product

import numpy as np
import pytest

from ridgecast.operators import regrid
from ridgecast.queries.downscaling import gaussian_regrid
from tests.support import collect_by_key, run_sql, table


def interpolate(spark, nodes, points):
    grid_df = table(
        spark,
        "forecast_grid",
        [{"lat": lat, "lon": lon, "t2": t2} for lat, lon, t2 in nodes],
    )
    cells = [
        {"h3_index": cell_id, "lat": lat, "lon": lon}
        for cell_id, (lat, lon) in enumerate(points)
    ]
    result_df = regrid.bilinear(
        grid_df.select(*grid_df.columns[:6]), table(spark, "hex_cells", cells)
    )
    return {
        points[cell_id]: row.t2
        for cell_id, row in collect_by_key(result_df, "h3_index").items()
    }


def test_bilinear_reproduces_plane_across_patches_and_longitude_wraparound(spark):
    axis = np.arange(-2.5, 2.75, 0.25).tolist()
    nodes = [(lat, lon % 360, 3 * lat - 2 * lon) for lat, lon in product(axis, axis)]
    points = [
        tuple(point)
        for point in np.random.default_rng(1).uniform(-2.5, 2.49, (200, 2)).tolist()
    ]
    points += [(0, 0), (2, -2), (-1e-18, -1e-18)]
    actual = interpolate(spark, nodes * 2, points)
    assert actual == pytest.approx(
        {(lat, lon): 3 * lat - 2 * lon for lat, lon in points}
    )


def test_bilinear_falls_back_to_nearest_corner_on_missing_data(spark):
    nodes = [(10, 20, 1), (10, 20.25, 2), (10.25, 20, None)]
    nodes += [(89.75, 180, 4), (89.75, 180.25, 4), (90, 180, 6), (90, 180.25, 8)]
    expected = {
        (10.125, 20.125): 1,
        (10.01, 20.13): 2,
        (10.2, 20.01): None,
        (10.2, 20.2): None,
        (9.9, 19.9): 1,
        (90, -179.875): 7,
    }
    assert interpolate(spark, nodes, [*expected, (11, 21), (-50, 0)]) == expected


@pytest.mark.parametrize("outlier", [300.0, float(np.float32(1e12))])
def test_gaussian_is_within_tolerance_of_weighted_mean_over_all_nodes(spark, outlier):
    rng = np.random.default_rng(2)
    axis = np.arange(-3, 3, 0.25).tolist()
    nodes = [
        (lat, lon, float(rng.integers(250, 310)))
        for lat, lon in product(axis, axis)
        if rng.random() < 0.4
    ]
    nodes.append((3.0, 0.0, outlier))
    rows = [
        {"lat": lat, "lon": lon % 360, "t2": t2}
        for lat, lon, t2 in [*nodes, *nodes[:9], (3.0, 1.0, math.nan)]
    ]
    points = [*rng.uniform(-3.5, 3.5, (150, 2)).tolist(), (3.25, 0.0)]
    expected = {}
    for cell_id, point in enumerate(points):
        distances = np.array([math.dist(point, node[:2]) for node in nodes])
        if distances.min() <= 0.25:
            expected[cell_id] = np.average(
                [node[2] for node in nodes], weights=np.exp(-((distances / 0.25) ** 2))
            )
    cells_df = table(
        spark,
        "hex_cells",
        [{"h3_index": i, "lat": y, "lon": x} for i, (y, x) in enumerate(points)],
    )
    actual = collect_by_key(
        regrid.interpolate_gaussian(
            table(spark, "forecast_grid", rows), cells_df, "t2"
        ),
        "h3_index",
    )
    assert {cell_id: row.t2 for cell_id, row in actual.items()} == pytest.approx(
        expected, abs=0.01, rel=0
    )


def test_gaussian_matches_reference_sql_on_sample_grid(spark, small_data_dir):
    reference_sql = """
        SELECT model, init_time, step, h3_index, sum(exp(-16 * r * r) * t2) / sum(exp(-16 * r * r)) AS t2
        FROM (
            SELECT *, sqrt((n.lat - c.lat) ** 2 + ((n.lon - c.lon + 540) % 360 - 180) ** 2) AS r
            FROM (SELECT DISTINCT * FROM forecast_grid) AS n JOIN hex_cells AS c ON h3_res = 5
            WHERE step <= 20 AND isfinite(t2))
        GROUP BY ALL HAVING min(r) <= 0.25
    """
    expected = {
        tuple(row.values())[:4]: row["t2"]
        for row in run_sql(reference_sql, small_data_dir).to_pylist()
    }
    actual = {
        row[:4]: row.t2 for row in gaussian_regrid(spark, small_data_dir).collect()
    }
    assert actual == pytest.approx(expected, abs=0.01)
