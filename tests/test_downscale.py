"""Tests for terrain corrections and downscaling against hand-calculated values."""

from itertools import product

import pytest

from ridgecast.operators import corrections, downscale
from ridgecast.operators.corrections import PhysicsConfig
from ridgecast.schema import GRID_KEY, get_measure_columns, get_computable_measures
from tests.support import collect_by_key, table

TARGET_SCHEMA = "h3_res int, h3_index bigint, lat double, lon double, elev double, slope double, aspect double, z_ref double"


def create_uniform_grid(spark, *runs):
    corners = product((0.0, 0.25), repeat=2)
    return table(
        spark,
        "forecast_grid",
        [run | {"lat": lat, "lon": lon} for lat, lon in corners for run in runs],
    )


def targets(spark, *cells):
    defaults = {
        "lat": 0.125,
        "lon": 0.125,
        "elev": 0,
        "slope": 0,
        "aspect": 0,
        "z_ref": 0,
    }
    return table(
        spark,
        TARGET_SCHEMA,
        [defaults | {"h3_index": i} | overrides for i, overrides in enumerate(cells)],
    )


def test_terrain_factors(spark):
    terrain = [(1000, 30), (-4000, 60), (500, 45), (7000, 0), (None, 10), (0, None)]
    targets_df = targets(
        spark, *({"elev": elev, "slope": slope} for elev, slope in terrain)
    )
    rows = (
        corrections.with_terrain_factors(targets_df, PhysicsConfig())
        .orderBy("h3_index")
        .collect()
    )
    assert [row.wind_factor for row in rows] == pytest.approx(
        [1.69, 0.13, 1.495, 3.1, None, None]
    )
    assert [row.humidity_factor for row in rows] == pytest.approx(
        [0.6065307, 1.5, 0.7788008, 0.05, None, 1]
    )
    assert [row.relief_factor for row in rows] == pytest.approx(
        [1.56, 1.3, 1.495, 3.1, None, None]
    )


def test_lapse_rate_is_clamped_or_falls_back_to_default(spark):
    cases = [(-9, 0), (-30, 0), (15, 0), (None, 0), (-9, 1500)]
    steps = [
        {"step": step, "mean_diff_c": diff, "z_ref": z_ref}
        for step, (diff, z_ref) in enumerate(cases)
    ]
    rates_df = corrections.with_lapse_rate(
        table(spark, "step int, mean_diff_c double, z_ref double", steps),
        PhysicsConfig(),
    )
    actual = [
        (row.lapse_rate, row.is_default) for row in rates_df.orderBy("step").collect()
    ]
    assert actual == [
        (-0.006, False),
        (-0.0098, False),
        (0.005, False),
        (-0.0065, True),
        (-0.0065, True),
    ]


def test_units_are_inferred_per_run_and_variable(spark):
    weather = {"u10": 0, "v10": -5, "apcp": 0.002, "z": 55000}
    grid_df = create_uniform_grid(
        spark,
        weather | {"model": "si", "t2": 300, "t": 291, "msl": 101325, "q": 0.01},
        weather | {"model": "mixed", "t2": 26.85, "t": 291, "msl": 1013.25, "q": 10},
    )
    targets_df = targets(
        spark, {"elev": 500, "slope": 45}, {"elev": 500, "slope": 45, "aspect": 180}
    )
    rows = collect_by_key(downscale.downscale(grid_df, targets_df), "model", "h3_index")
    expected = {
        "temperature_2m_c": 23.85,
        "temp_diff_850hpa_2m_c": -6,
        "wind_speed_10m_ms": 7.475,
        "wind_direction_10m_deg": 0,
        "wind_shear_magnitude_ms": None,
        "specific_humidity_gkg": 7.788008,
        "moisture_flux_v": -58.21536,
        "pressure_msl_hpa": 1013.25,
        "precipitation_mm_6hr": 4.485,
        "geopotential_anomaly_500hpa_m": 34.43917,
    }
    for model in ("si", "mixed"):
        assert {name: rows[model, 0][name] for name in expected} == pytest.approx(
            expected
        )
        assert rows[model, 1].precipitation_mm_6hr == pytest.approx(2.99)


def test_computes_measures_only_for_available_variables(spark):
    grid_df = create_uniform_grid(spark, {"t2": 10, "apcp": 0.001}).select(
        *GRID_KEY, "t2", "apcp"
    )
    result_df = downscale.downscale(grid_df, targets(spark, {"elev": 1000}))
    assert get_measure_columns(result_df.columns) == [
        "temperature_2m_c",
        "precipitation_mm_6hr",
    ]
    assert result_df.first()[-2:] == pytest.approx((3.5, 1.3))


def test_skipping_variables_excludes_dependent_measures():
    assert [
        len(get_computable_measures(skipped))
        for skipped in ([], ["apcp", "w"], ["q", "apcp", "w"])
    ] == [22, 20, 16]
