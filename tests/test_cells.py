"""Tests for H3 cell enumeration, exact cell geometry and spatial joins."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ridgecast.functions import cell_geometry
from ridgecast.functions.cell_geometry import AUTHALIC_RADIUS_KM
from ridgecast.operators import cells, cover, regions, spatial
from ridgecast.queries.cells import cell_centres, region_cell_cover
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_cell_id,
    read_sample_table,
    table,
    write_tables,
)

SPHERE_AREA_KM2 = 4 * math.pi * AUTHALIC_RADIUS_KM**2


def make_region(region_id, *bounds, resolutions=None):
    return {"region_id": region_id, "resolutions": resolutions} | dict(
        zip(spatial.BOX_COLUMNS, bounds)
    )


def test_generate_all_cells_returns_expected_distinct_counts(spark):
    counts_df = (
        cells.generate_all_cells(spark, range(4)).distinct().groupBy("h3_res").count()
    )
    assert dict(counts_df.collect()) == {res: 2 + 120 * 7**res for res in range(4)}


def test_pentagon_has_fewer_descendants_than_hexagon(spark):
    parents_df = table(
        spark,
        "hex_cells",
        [
            {"h3_index": make_cell_id(base, 0), "h3_res": 1, "lat": base}
            for base in (3, 4)
        ],
    )
    assert dict(
        cells.explode_descendants(parents_df, 4)
        .distinct()
        .groupBy("lat")
        .count()
        .collect()
    ) == {3: 2401, 4: 2001}


def test_centres_and_areas_match_published_h3_values(spark):
    expected = {
        0x85283473FFFFFFF: (37.34579337536848, -121.97637597255124, 265.0925581283),
        0x8928308280FFFFF: (37.77670234943567, -122.41845932318311, 0.1093981886),
        0x8009FFFFFFFFFFF: (64.70000012793489, 10.53619907546767, 2562182.162955),
    }
    cells_df = table(
        spark, "h3_index bigint", [{"h3_index": index} for index in expected]
    )
    for index, row in collect_by_key(
        cover.with_areas(cover.with_centres(cells_df)), "h3_index"
    ).items():
        assert row[1:] == pytest.approx(expected[index], rel=1e-9)


def test_cell_areas_sum_to_sphere_area_at_each_resolution(spark):
    totals_df = (
        cover.with_areas(cells.generate_all_cells(spark, range(4)))
        .groupBy("h3_res")
        .sum("area_km2")
    )
    assert dict(totals_df.collect()) == pytest.approx(
        dict.fromkeys(range(4), SPHERE_AREA_KM2), rel=1e-12
    )


def test_cover_boxes_matches_filtering_all_cells(spark):
    boxes = [
        (-90, 90, -180, 180),
        (60, 70, 0, 20),
        (86, 90, -180, 0),
        (-20, -10, 172, 180),
        (0, 0.1, 0, 170),
    ]
    rows = [
        make_region(region_id, *box, resolutions=[0, 2, 3])
        for region_id, box in enumerate([*boxes, (5, 4, 0, 9)])
    ]
    regions_df = table(spark, "job_regions", rows)
    all_cells_df = cover.with_centres(cells.generate_all_cells(spark, [0, 2, 3]))
    assert_same_rows(
        cover.cover_boxes(regions_df),
        regions.find_region_cells(regions_df, all_cells_df),
    )


def test_total_cell_area_approximates_region_area(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, job_regions=[make_region(1, 46, 46.1, 8, 8.1, resolutions=[10])]
    )
    (row,) = region_cell_cover(spark, input_dir).collect()
    area_fraction = (
        (math.sin(math.radians(46.1)) - math.sin(math.radians(46))) / 2 * 0.1 / 360
    )
    assert row.area_km2 == pytest.approx(area_fraction * SPHERE_AREA_KM2, rel=0.01)


def test_cell_centres_includes_every_input_cell_id(spark, small_data_dir, tmp_path):
    rows_by_id = collect_by_key(
        cell_centres(spark, small_data_dir, str(tmp_path)), "h3_index"
    )
    input_rows = read_sample_table(small_data_dir, "hex_cells").to_pylist()
    assert {index: row.h3_res for index, row in rows_by_id.items()} == {
        row["h3_index"]: row["h3_res"] for row in input_rows
    }
    assert all(
        0.5 < row.area_km2 * (2 + 120 * 7**row.h3_res) / SPHERE_AREA_KM2 < 1.25
        for row in rows_by_id.values()
    )


def test_join_points_to_boxes_matches_brute_force_across_box_sizes(spark):
    rng = np.random.default_rng(6)
    points = (rng.normal(0, 1, (400, 2)) * rng.choice([0.05, 1, 20], (400, 1))).round(
        2
    ).tolist() + [[90, 180]]
    sizes = rng.choice([0, 0.03, 0.125, 0.6, 2, 30, 900, -1], (120, 2)).tolist()
    boxes = [
        (y, y + height, x - width, x)
        for (y, x), (height, width) in zip(points[::-1], sizes)
    ]
    joined_df = spatial.join_points_to_boxes(
        table(
            spark,
            "hex_cells",
            [{"h3_index": n, "lat": y, "lon": x} for n, (y, x) in enumerate(points)],
        ),
        table(
            spark,
            "job_regions",
            [make_region(region_id, *box) for region_id, box in enumerate(boxes)],
        ),
    )
    assert set(collect_by_key(joined_df, "region_id", "h3_index")) == {
        (region_id, point_id)
        for region_id, (south, north, west, east) in enumerate(boxes)
        for point_id, (lat, lon) in enumerate(points)
        if south <= lat <= north and west <= lon <= east
    }


def test_find_nearest_cells_searches_across_antimeridian_and_pole(spark):
    centres = [
        (0, -179.95),
        (0, 179.8),
        (89.95, -170),
        (89.7, 10),
        (40, 5.1),
        (40, 4.9),
        (-30, 0.32),
    ]
    cells_df = table(
        spark,
        "hex_cells",
        [{"h3_index": n, "lat": y, "lon": x} for n, (y, x) in enumerate(centres)],
    )
    points = [(0, 179.99), (89.95, 10), (40, 5), (-30, 0)]
    rows = [
        {"id": point_id, "lat": lat, "lon": lon}
        for point_id, (lat, lon) in enumerate(points)
    ]
    points_df = table(spark, "id int, lat double, lon double", rows)
    assert dict(
        spatial.find_nearest_cells(points_df, cells_df, "id", 30)
        .select("id", "h3_index")
        .collect()
    ) == {0: 0, 1: 2, 2: 4}


def test_centre_is_computed_once_per_distinct_cell(monkeypatch):
    ids = [make_cell_id(9, 3), make_cell_id(8, 1, 2), make_cell_id(4)]
    batch_sizes = []
    original_in_plane = cell_geometry._in_plane
    expected = [
        cell_geometry._compute_centres(pa.array([cell_id]))[0].as_py()
        for cell_id in ids
    ]
    monkeypatch.setattr(
        cell_geometry,
        "_in_plane",
        lambda batch: batch_sizes.append(len(batch)) or original_in_plane(batch),
    )
    assert (
        cell_geometry._compute_centres(pa.array(ids * 21)).to_pylist()
        == [pytest.approx(centre) for centre in expected] * 21
    )
    assert batch_sizes == [3]
