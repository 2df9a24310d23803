"""Query tests on small inputs with hand-computed results: band boundaries, ties, wraparound and NaN."""

import math
from datetime import date

import pytest

from ridgecast import queries
from ridgecast.sources.tables import SCHEMAS
from tests.support import at_hour, make_cell_id, write_tables

NAN = float("nan")
A, B, C, D = (make_cell_id(8, 0, 0, 0, 0, digit) for digit in range(4))
CENTRES = [
    {"h3_index": index, "lat": lat, "lon": 1} for lat, index in enumerate((A, B, C))
]


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query and collects sorted rows of the selected columns. Omitted tables are empty."""

    def run_query(query_name, columns, *forecasts, **tables):
        published_rows = [{"h3_index": A} | row for row in forecasts]
        tables = (
            dict.fromkeys(SCHEMAS, []) | tables | {"published_forecast": published_rows}
        )
        df = queries.get_query_registry()[query_name](
            spark, write_tables(tmp_path / query_name, **tables)
        ).select(*columns.split())
        rows = df.orderBy(*df.columns).collect()
        return [
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def make_rows(names, *values, **common_fields):
    return [
        dict(zip(names.split(), row, strict=True)) | common_fields for row in values
    ]


def make_boxes(*boxes, key="region_id", **common_fields):
    return make_rows(
        f"{key} min_lat max_lat min_lon max_lon",
        *((n, *box) for n, box in enumerate(boxes, 1)),
        **common_fields,
    )


def test_hottest_cells_ranks_nulls_last_and_continues_into_next_valid_time(ask):
    first_rows = make_rows(
        "h3_index temperature_2m_c", (A, NAN), (D, 5), (C, 5), (B, -9)
    )
    later_rows = [
        {"valid_time": at_hour(6 * step), "temperature_2m_c": 40 + step}
        for step in range(1, 20)
    ]
    columns = "place h3_index lat temperature_2m_c"
    result = ask(
        "hottest_cells",
        columns,
        *first_rows,
        *later_rows,
        {"h3_res": 4},
        hex_cells=CENTRES,
    )
    assert result[:5] == [
        (1, C, 2, 5),
        (2, D, None, 5),
        (3, B, 1, -9),
        (4, A, 0, None),
        (5, A, 0, 41),
    ]
    assert result[-1] == (20, A, 0, 56)


def test_strongest_shear_threshold_is_exclusive(ask):
    shears = (A, 0, 20), (A, 6, NAN), (B, 6, 21), (B, 0, 21), (A, 12, 21), (C, 0, 30)
    rows = make_rows(
        "h3_index valid_time wind_shear_magnitude_ms",
        *((c, at_hour(h), s) for c, h, s in shears),
    )
    result = ask("strongest_shear", "place h3_index valid_time", *rows)
    assert result == [
        (1, C, at_hour(0)),
        (2, A, at_hour(12)),
        (3, B, at_hour(0)),
        (4, B, at_hour(6)),
    ]


def test_bounding_boxes_are_inclusive_and_do_not_wrap(ask):
    rows = make_rows(
        "h3_index temperature_2m_c precipitation_mm_6hr",
        (A, 1, -1),
        (B, NAN, 4),
        (C, 9, 9),
        (D, 9, 9),
    )
    tables = {
        "hex_cells": CENTRES,
        "job_regions": make_boxes(
            (0, 1, 1, 1), (0, 1, 1, 1), (1, 0, 0, 2), (0, 2, 170, 5)
        ),
    }
    extract = ask(
        "region_extract", "region_id h3_index temperature_2m_c", *rows, **tables
    )
    assert extract == [(1, A, 1), (1, B, None), (2, A, 1), (2, B, None)]
    summary = ask(
        "region_summary",
        "region_id cells mean_temp_c max_temp_c mean_rain_mm max_wind_ms",
        *rows,
        **tables,
    )
    assert summary == [(1, 2, 1, 1, 1.5, None), (2, 2, 1, 1, 1.5, None)]


def test_city_forecast_uses_latest_run_covering_region(ask):
    rows = [{"valid_time": at_hour(hours)} for hours in range(101)] + [
        {"h3_index": B, "run_hour": 12}
    ]
    regions = make_boxes((0, 0, 0, 2), (0, 1, 0, 2))
    result = ask(
        "city_forecast",
        "region_id place run_hour valid_time",
        *rows,
        hex_cells=CENTRES,
        job_regions=regions,
    )
    assert result == [
        *((1, hours + 1, 0, at_hour(hours)) for hours in range(100)),
        (2, 1, 12, at_hour(0)),
    ]


def test_published_quality_allows_direction_360_and_ignores_all_null_measures(ask):
    rows = make_rows(
        "h3_index valid_time wind_direction_10m_deg precipitation_mm_6hr specific_humidity_gkg",
        (A, at_hour(0), 360, -0.5, NAN),
        (B, at_hour(0), 361, 0, None),
        (A, at_hour(6), NAN, None, NAN),
    )
    columns = "n_rows cells times absent_rows measures missing_values negative_humidity negative_rain bad_directions"
    assert ask("published_quality", columns, *rows) == [(3, 2, 2, 1, 2, 2, 0, 1, 1)]


def test_weather_classes_at_band_boundaries(ask):
    measures = (
        "temp_diff_850hpa_2m_c wind_shear_magnitude_ms vertical_velocity_500hpa_pas"
    )
    measures += " geopotential_anomaly_500hpa_m"
    boundary_values = (
        (-15, 5, -0.5, 0),
        (-5, 10, 0, -1),
        (0, 10.5, 0.5, 1),
        (NAN, 4.5, 0.75, None),
    )
    rows = make_rows(
        f"run_hour {measures}",
        *((n, *values) for n, values in enumerate(boundary_values)),
    )
    assert [
        band for *_, band in ask("weather_classes", "indicator run_hour band", *rows)
    ] == [
        *("normal", "trough", "ridge", "unknown"),
        *("moderate", "moderate", "strong", "weak"),
        *("conditionally_unstable", "neutral", "neutral", "unknown"),
        *("weak_ascent", "weak_descent", "weak_descent", "subsidence"),
    ]


def test_daily_cell_summary_starts_new_day_at_midnight(ask):
    readings = (at_hour(12), 4, 3), (at_hour(18), -2, -1), (at_hour(24), 9, NAN)
    rows = make_rows("valid_time temperature_2m_c precipitation_mm_6hr", *readings)
    result = ask(
        "daily_cell_summary", "valid_date times min_temp_c mean_temp_c rain_mm", *rows
    )
    assert result == [
        (date(2026, 4, 1), 2, -2, 1, 2),
        (date(2026, 4, 2), 1, 9, 9, None),
    ]


def test_wind_rose_uses_latest_run_and_breaks_sector_ties_clockwise(ask):
    winds = (
        (0, 0, 2, 360),
        (0, 1, 4, 337.5),
        (0, 2, 1, 22.5),
        (0, 3, 0, 90),
        (0, 4, 9, 180),
        (6, 4, NAN, 180),
    )
    columns = "run_hour valid_time wind_speed_10m_ms wind_direction_10m_deg"
    rows = make_rows(
        columns,
        *((run_hour, at_hour(hours), *wind) for run_hour, hours, *wind in winds),
    )
    result = ask("wind_rose", "sector times share mean_speed_ms", *rows)
    assert result == [("N", 2, 0.5, 3), ("NE", 1, 0.25, 1), ("calm", 1, 0.25, 0)]


def test_fitted_lapse_rate_returns_regression_stats_or_null_when_undefined(ask):
    readings = (
        (0, A, 10),
        (0, B, 6),
        (0, C, -4),
        (0, D, 99),
        (6, A, 3),
        (6, B, 3),
        (12, A, 1),
        (12, B, NAN),
    )
    result = ask(
        "fitted_lapse_rate",
        "run_hour cells lapse_c_per_km sea_level_c r_squared",
        *make_rows("run_hour h3_index temperature_2m_c", *readings),
        cell_terrain=make_rows("h3_index elev", (A, 0), (B, 1000), (C, 2000)),
    )
    assert result == [
        (0, 3, -7, 11, round(98 / 104, 4)),
        (6, 2, 0, 3, None),
        (12, 1, None, None, None),
    ]


def test_run_to_run_change_uses_previous_run_even_with_missing_values(ask):
    readings = (0, 1, 350), (6, 3, 10), (12, NAN, 190), (18, 5, 360)
    rows = make_rows("run_hour temperature_2m_c wind_direction_10m_deg", *readings)
    result = ask(
        "run_to_run_change", "run_hour previous_init_time temp_change_c veer_deg", *rows
    )
    assert result == [
        (6, at_hour(0), 2, 20),
        (12, at_hour(6), None, -180),
        (18, at_hour(12), None, 170),
    ]


def test_forecast_error_is_measured_against_same_model_analysis(ask):
    readings = (0, A, 13), (0, B, 6), (0, C, 1), (12, A, 10), (12, B, 10), (12, C, NAN)
    rows = make_rows(
        "run_hour h3_index temperature_2m_c", *readings, valid_time=at_hour(12)
    )
    result = ask(
        "forecast_error_by_lead",
        "lead_hours measure pairs bias mae rmse",
        *rows,
        rows[0] | {"model": "Beta"},
    )
    assert result == [(12, "temperature_2m_c", 2, -0.5, 3.5, round(math.sqrt(12.5), 4))]


def test_model_spread_requires_two_models_and_breaks_ties_by_name(ask):
    readings = ("b", A, 4), ("Z", A, 4), ("c", A, 1), ("b", B, 1), ("c", B, NAN)
    columns = "h3_index models mean_temp_c spread_c range_c warmest_model"
    result = ask(
        "model_spread",
        columns,
        *make_rows("model h3_index temperature_2m_c", *readings),
    )
    assert result == [(A, 3, 3, round(math.sqrt(3), 4), 3, "Z")]


def test_anomaly_normals_deduplicate_past_valid_times_and_group_by_hour(ask):
    readings = (
        (1, 0, 2),
        (1, 24, 50),
        (1, 30, 1),
        (1, 48, 50),
        (1, 96, 50),
        (2, 24, 4),
        (2, 48, NAN),
    )
    readings += (4, 72, 10), (4, 78, NAN), (4, 84, 7)
    rows = make_rows(
        "run_date valid_time temperature_2m_c",
        *((date(2026, 4, d), at_hour(h), t) for d, h, t in readings),
    )
    result = ask(
        "forecast_anomalies",
        "measure valid_time forecast_value samples normal spread anomaly",
        *rows,
    )
    assert len(result) == 15
    assert [row[2:] for row in result if row[0] == "temperature_2m_c"] == [
        (10, 2, 3, round(math.sqrt(2), 4), 7),
        (None, 1, 1, None, None),
        (7, 0, None, None, None),
    ]


def test_correction_impact_by_elevation_band_and_regrid_fill_counts(ask):
    corners = (0, 0, 1, NAN), (0, 0.25, 1, 1), (0.25, 0, 1, 1), (0.25, 0.25, None, 1)
    nodes = make_rows("lat lon u10 msl", *corners, t2=9, q=1)
    tables = {
        "forecast_grid": nodes * 2,
        "forecast_models": [{"skip_vars": ["q"]}],
        "hex_cells": make_rows("h3_index", (A,), (B,), (C,), lat=0.1, lon=0.1),
        "cell_terrain": make_rows("h3_index elev", (A, -100), (C, 1000)),
    }
    impact = ask(
        "correction_impact", "band_m cells mean_temp_shift_c mean_wind_factor", **tables
    )
    assert impact == [(-500, 1, 2.6, 0.88), (0, 1, 1.95, 0.91), (1000, 1, -4.55, 1.21)]
    report = ask(
        "regrid_fill_report", "var_name blended nearest_filled missing", **tables
    )
    fill_counts = {name: counts for name, *counts in report}
    assert [fill_counts[name] for name in ("t2", "u10", "msl", "q")] == [
        [3, 0, 0],
        [0, 3, 0],
        [0, 0, 3],
        [0, 0, 3],
    ]


def test_run_profile_counts_duplicate_rows_once(ask):
    nodes = make_rows(
        "step lat lon t2", (0, 1, 5, 2), (0, 1, 5, 2), (30, 1, 5, 8), (0, -1, 6, NAN)
    )
    columns = (
        "var_name n_rows repeats steps nodes min_lat missing mean_value is_skipped"
    )
    result = ask(
        "run_profile",
        columns,
        forecast_grid=nodes,
        forecast_models=[{"skip_vars": ["t2"]}],
    )
    assert {
        ("t2", 3, 1, 2, 2, -1, 1, 5, True),
        ("z", 3, 1, 2, 2, -1, 3, None, False),
    } < set(result)


def test_dem_lattice_is_padded_and_clamped_to_valid_coordinates(ask):
    regions = make_boxes(
        (-85, 85, -175, 175), (88, 90, 179, 180), (0, 0.2, 0, 0.05), (1, 0, 0, 1)
    )
    assert ask(
        "dem_lattice",
        "region_id is_global south north step_deg ny nx",
        job_regions=regions,
    ) == [
        (1, True, -85, 85, 0.175, 972, 2000),
        (2, False, 87.95, 90, 0.001, 2050, 1050),
        (3, False, -0.05, 0.25, 0.0003, 1000, 500),
    ]


def test_tile_overlap_includes_tile_touching_corner_of_padded_box(ask):
    tiles = make_boxes(
        (-0.5, 0, -0.5, 0),
        (0, 0.5, 0, 0.5),
        (0.5, 1, 0, 0.5),
        key="tile_id",
        ny=2,
        nx=2,
    )
    tiles[1]["posts"] = [None] * 4
    regions = make_boxes((0.05, 0.4, 0.05, 0.4), (0.3, 0.29, 0, 0.4))
    result = ask(
        "tile_overlap",
        "region_id tile_id is_sound",
        dem_tiles=tiles,
        job_regions=regions,
    )
    assert result == [(1, 1, False), (1, 2, True)]


def test_raster_profile_distinguishes_nodata_from_absent_pixels(ask):
    pixel_size_m = 111320 / 64
    pixels = make_rows(
        "iy ix elev",
        (0, 0, 0),
        (0, 1, 0),
        (1, 0, pixel_size_m),
        (1, 1, pixel_size_m),
        (0, 0, 0),
        (1, 3, NAN),
    )
    result = ask(
        "raster_profile",
        "ny nx pixels voids absent mean_elev max_slope",
        dem_pixels=pixels,
    )
    assert result == [(2, 4, 5, 1, 3, pixel_size_m / 2, 45)]


def test_rewritten_file_is_counted_once_and_marks_older_rollups_stale(ask):
    make_key = "weather/model=M/date=2026-04-01/hour=0/h3_res={}.parquet".format
    listing = make_rows(
        "object_key modified size_bytes row_group_bytes",
        (make_key("5/a"), at_hour(0), 900, [900]),
        (make_key("5/a"), at_hour(2), 10, [3, None]),
        (make_key("5/b"), at_hour(0), 20, []),
        (make_key("4/a"), at_hour(1), 5, None),
        (make_key("3/a"), at_hour(2), 1, [1]),
    )
    columns = "h3_res files unreadable_files file_bytes row_groups compressed_bytes"
    sizes = ask("partition_sizes", columns, output_listing=listing * 2)
    assert sizes == [(3, 1, 0, 1, 1, 1), (4, 1, 1, 5, None, None), (5, 2, 0, 30, 2, 3)]
    assert ask("stale_rollups", "h3_res", output_listing=listing) == [(4,)]


def test_archive_merge_prefers_entire_current_partition_over_legacy(ask):
    legacy_keys = (0, f"{B:x}"), (6, f"{B:X}"), (6, f" {B:x}"), (6, "nonsense")
    current_row = {"temperature_2m_c": NAN}
    legacy_rows = make_rows("run_hour h3_index", *legacy_keys, temperature_2m_c=1.25)
    result = ask(
        "archive_merge",
        "run_hour h3_index temperature_2m_c origin",
        current_row,
        legacy_forecast=legacy_rows,
    )
    assert result == [(0, A, None, "current"), (6, B, 1.3, "legacy")]


def test_source_file_check_assigns_first_matching_status(ask):
    keys = [
        "ALPH/2026022924.nc",
        "ALPH/2026040100/x.nc",
        "ALPH/B2026040100",
        "ALPH/a20260401001",
        "alph/x.nc",
    ]
    chunks = make_rows(
        "object_key",
        *zip(keys),
        var_name="t2",
        lat0=0,
        lon0=0,
        ny=1,
        nx=1,
        node_values=[1],
    )
    chunks += [
        chunks[3],
        chunks[3] | {"step": 1, "node_values": [1, 2]},
        chunks[3] | {"step": 2, "node_values": None},
    ]
    columns = "object_key status chunks broken_chunks"
    result = ask(
        "source_file_check", columns, source_chunks=chunks, forecast_models=[{}]
    )
    assert [row[1] for row in result] == [
        "bad_time",
        "bad_time",
        "superseded",
        "accepted",
        "unknown_model",
    ]
    assert result[3][2:] == (3, 2)


def test_region_cell_cover_reports_zero_for_resolution_without_cells(ask):
    regions = make_boxes(
        (-90, 90, -180, 180), (10, 10.01, 10, 10.01), (1, 0, 0, 1), resolutions=[0]
    )
    result = ask("region_cell_cover", "region_id h3_res cells", job_regions=regions)
    assert result == [(1, 0, 122), (2, 0, 0), (3, 0, 0)]


def test_terrain_rollup_ignores_missing_values_and_computes_circular_mean_aspect(ask):
    children = make_rows(
        "h3_index elev aspect", (A, 100, 350), (B, 300, 20), (C, NAN, None)
    )
    opposite_aspects = make_rows(
        "h3_index aspect", (make_cell_id(9, 0), 90), (make_cell_id(9, 1), 270), h3_res=1
    )
    result = ask(
        "terrain_rollup",
        "h3_res children elev aspect aspect_circular",
        cell_terrain=children + opposite_aspects,
    )
    assert result == [(0, 2, None, 180, None), (4, 3, 200, 185, 5)]


def test_sea_cells_default_to_zero_and_resolution_without_terrain_falls_back_to_raster(
    ask,
):
    regions = make_boxes((0, 2, 0, 2), (2, 2, 0, 2), (0, 0, 0, 2), (50, 51, 0, 2))
    regions[2]["force_raster"] = True
    pixels = make_rows(
        "ix elev", (0, 10), (0, 10), (1, 40), (2, NAN), region_id=2, iy=0
    )
    terrain = make_rows("h3_index elev slope", (A, 300, 5), (B, NAN, 9))
    tables = {
        "job_regions": regions,
        "hex_cells": CENTRES,
        "cell_terrain": terrain,
        "dem_pixels": pixels,
    }
    assert ask(
        "terrain_coverage",
        "region_id cells matched min_elev max_slope terrain_source",
        **tables,
    ) == [
        (1, 3, 1, 0, 9, "cells"),
        (2, 1, 0, 0, 0, "raster"),
        (3, 1, 1, 300, 5, "raster"),
        (4, 0, 0, None, None, "raster"),
    ]
    means = ask("reference_elevation", "region_id samples z_ref", **tables)
    assert means == [(1, 3, 100), (2, 2, 25), (3, 0, None), (4, 0, None)]


def test_daily_mean_groups_by_run_date(ask):
    first_day = make_rows(
        "run_hour valid_time temperature_2m_c",
        (0, at_hour(72), 1),
        (12, at_hour(12), 4),
    )
    second_day = {"run_date": date(2026, 4, 2), "temperature_2m_c": NAN}
    result = ask("daily_mean", "run_date n_values mean_temp_c", *first_day, second_day)
    assert result == [(date(2026, 4, 1), 2, 2.5), (date(2026, 4, 2), 0, None)]


def test_derived_measures_for_single_grid_node(ask):
    node = dict(lat=0, lon=0, t2=290, t=280, u10=0, v10=-4, u=3, v=-4, q=2, z=NAN)
    columns = "temp_diff_850hpa_2m_c wind_direction_10m_deg wind_speed_850hpa_ms wind_shear_direction_deg"
    result = ask(
        "derived_measures",
        f"{columns} moisture_flux_v geopotential_anomaly_500hpa_m",
        forecast_grid=[node],
    )
    assert result == [(-10, 0, 5, 270, -8, None)]


def test_late_upload_counts_as_latest_run_and_is_not_an_outage(ask):
    def make_listing_row(init_hour, arrival_hour):
        return {
            "object_key": f"ALPH/ALPH_{at_hour(init_hour):%Y%m%d%H}_f000_f240_06.nc",
            "modified": at_hour(arrival_hour),
        }

    output_row = {
        "object_key": "weather/model=Alpha/date=2026-04-01/hour=0/h3_res=5/data.parquet",
        "modified": at_hour(3),
    }
    listing = [
        make_listing_row(0, 1),
        make_listing_row(12, 112),
        make_listing_row(30, 32),
        make_listing_row(48, 52),
    ]
    tables = {
        "source_listing": listing * 2,
        "output_listing": [output_row],
        "forecast_models": [{}],
    }
    assert ask("latest_run", "init_time", **tables) == [(at_hour(12),)]
    assert ask(
        "source_outages", "first_missing last_missing missed_runs", **tables
    ) == [(at_hour(24), at_hour(36), 2)]
    delays = ask(
        "publication_delay",
        "runs published_runs median_arrival_s max_arrival_s median_publish_s",
        **tables,
    )
    assert delays == [(4, 1, 3 * 3600, 100 * 3600, 2 * 3600)]


def test_point_forecast_returns_latest_rows_of_nearest_cell_within_max_distance(ask):
    rows = make_rows(
        "run_hour valid_time temperature_2m_c",
        (0, at_hour(0), 1),
        (0, at_hour(6), 2),
        (6, at_hour(6), NAN),
    )
    tables = {
        "hex_cells": CENTRES,
        "job_regions": make_boxes((0.2, 0, 1, 1), (0.4, 0.4, 1, 1), (1, 1, 1, 1)),
    }
    result = ask(
        "point_forecast",
        "region_id valid_time distance_km temperature_2m_c",
        *rows,
        **tables,
    )
    assert result == [(1, at_hour(0), 11.1195, 1), (1, at_hour(6), 11.1195, None)]


def test_region_id_ranges_span_parent_boundaries_and_pentagon_gaps(ask):
    ids = [
        make_cell_id(4, 0, 5),
        make_cell_id(4, 0, 6),
        make_cell_id(4, 2, 0),
        make_cell_id(4, 2, 2),
    ]
    cells = make_rows("h3_index", *zip(ids), h3_res=2, lat=0, lon=0)
    forecast_rows = make_rows(
        "h3_index run_hour",
        (ids[0], 0),
        (ids[0], 6),
        (ids[2], 0),
        (make_cell_id(4, 2, 1), 0),
        h3_res=2,
    )
    tables = {
        "hex_cells": cells,
        "cell_terrain": cells[3:],
        "job_regions": make_boxes((0, 1, 0, 1), resolutions=[2]),
    }
    result = ask(
        "region_id_ranges",
        "first_index last_index cells forecast_rows terrain_rows",
        *forecast_rows,
        **tables,
    )
    assert result == [(ids[0], ids[2], 3, 3, 0), (ids[3], ids[3], 1, 0, 1)]
