"""Tests for point-to-cell H3 indexing and for joining forecasts to events by location and time."""

import math
from datetime import date

import numpy as np
import pytest

from ridgecast.functions import cell_geometry, cell_ids
from ridgecast.functions.angles import great_circle_km
from ridgecast.operators import cells, cover
from ridgecast.operators.event_weather import join_forecast_to_events
from tests.support import at_hour, table

# A point and its cell, from the H3 documentation's examples.
POINT = {"lat": 37.3615593, "lon": -122.0553238}
CELL = 0x85283473FFFFFFF
# Centre-to-vertex distance of a base cell in the middle of an icosahedron face, where the projection does not shrink it.
MAX_RADIUS_KM = 1405


@pytest.mark.parametrize("res", [0, 3, 4])
def test_cell_centre_maps_back_to_same_cell(spark, res):
    centres_df = cover.with_centres(cells.generate_all_cells(spark, [res]))
    assert (
        centres_df.withColumn("found", cell_geometry.latlon_to_cell("lat", "lon", res))
        .filter("found <> h3_index")
        .isEmpty()
    )


@pytest.mark.parametrize("res", [0, 1, 2, 9, 15])
def test_points_map_to_valid_nearby_cells(spark, res):
    uniform_points_df = spark.range(40_000).selectExpr(
        "degrees(asin(2 * rand(1) - 1)) AS y", "360 * rand(2) - 180 AS x"
    )
    pentagons_df = cover.with_centres(
        cells.generate_all_cells(spark, [0]).filter(
            f"{cell_ids.base_cell('h3_index')} IN (4, 38)"
        )
    )
    repeated_pentagons_df = pentagons_df.selectExpr("*", "explode(sequence(1, 2000))")
    jitter_scale = f"6 / pow(7, {res / 2})"
    points_df = uniform_points_df.union(
        repeated_pentagons_df.selectExpr(
            f"lat + randn(3) * {jitter_scale}", f"lon + randn(4) * {jitter_scale}"
        )
    )
    indexed_df = cover.with_centres(
        points_df.withColumn("h3_index", cell_geometry.latlon_to_cell("y", "x", res))
    )
    is_valid, distance_km = indexed_df.selectExpr(
        cell_ids.is_valid_cell("h3_index"), great_circle_km("y", "x", "lat", "lon")
    ).toArrow()
    assert np.all(is_valid) and np.max(distance_km) < MAX_RADIUS_KM / 7 ** (res / 2)


def test_joins_latest_run_covering_event_time_per_model(spark):
    def make_forecast_row(hour, temperature, **overrides):
        return {
            "h3_index": CELL,
            "valid_time": at_hour(hour),
            "temperature_2m_c": temperature,
        } | overrides

    rows = [
        make_forecast_row(0, 0),
        make_forecast_row(6, 6, precipitation_mm_6hr=1),
        make_forecast_row(12, 18, precipitation_mm_6hr=2),
        make_forecast_row(18, math.nan),
    ]
    rows += [
        make_forecast_row(6, 50, run_hour=6),
        make_forecast_row(18, 50, run_hour=6),
        make_forecast_row(24, 56, run_hour=6),
    ]
    rows += [
        make_forecast_row(
            hour, 70, model="Beta", run_date=date(2026, 3, 31), run_hour=21
        )
        for hour in (3, 9)
    ]
    event_hours = [-1, 1.5, 6, 9, 9, 13, 19, 24, None]
    events = [
        POINT | {"hour": hour, "seen": None if hour is None else at_hour(hour)}
        for hour in event_hours
    ]
    events += [{"hour": 99, "seen": at_hour(1), "lat": 91, "lon": 0}]
    events = table(
        spark,
        "lat double, lon double, hour double, seen timestamp_ntz, model string",
        events,
    )
    joined_df = join_forecast_to_events(
        events, table(spark, "published_forecast", rows), "seen"
    ).orderBy("hour", "model")
    assert joined_df.select(
        "hour", "h3_index", "init_time", "temperature_2m_c", "precipitation_mm_6hr"
    ).collect() == [
        (None, CELL, None, None, None),
        (-1, CELL, None, None, None),
        (1.5, CELL, at_hour(0), 1.5, 1),
        (6, CELL, at_hour(0), 6, 2),
        (6, CELL, at_hour(-3), 70, None),
        *[(9, CELL, at_hour(0), 12, 2)] * 2,
        (13, CELL, at_hour(0), None, None),
        (19, CELL, at_hour(6), 51, None),
        (24, CELL, None, None, None),
        (99, None, None, None, None),
    ]
