"""Window functions over per-cell time series.

Each window partition contains either the steps of one run or the runs that forecast one valid time,
so its size is bounded by the forecast horizon regardless of the size of a run or the archive.
"""

from pyspark.sql import DataFrame

from ridgecast.functions import derive, aliased_columns, over
from ridgecast.functions.angles import turn
from ridgecast.functions.numeric import as_double, to_fixed_point
from ridgecast.functions.times import EPOCH, add_hours, run_time
from ridgecast.operators.extracts import filter_shear_above
from ridgecast.schema import (
    MEASURES,
    PARTITION_COLUMNS,
    ROW_KEY,
    FORECAST_KEY,
    STEP_HOURS,
)

STRONG_SHEAR_MS = 10
_CELL_KEY = (*PARTITION_COLUMNS, "h3_index")


def compute_rain_accumulation(df: DataFrame) -> DataFrame:
    """Compute exact cumulative rainfall per run, and a rolling 24-hour sum that is null if any step is missing."""
    decimal_places = MEASURES["precipitation_mm_6hr"].places
    preceding_steps = 24 // STEP_HOURS - 1
    rain = derive(
        df, rain=to_fixed_point("precipitation_mm_6hr", decimal_places)
    ).filter("rain IS NOT NULL")
    # Partition by offset within the step so that only times a whole number of steps apart share a 24-hour window.
    step_offset = f"pmod(bigint(valid_time - {EPOCH}), {STEP_HOURS * 3600})"
    window_24h = over(
        [*_CELL_KEY, step_offset], f"valid_time ROWS {preceding_steps} PRECEDING"
    )
    window_start = add_hours("valid_time", -preceding_steps * STEP_HOURS)
    is_full_window = f"count(*) {window_24h} > {preceding_steps} AND min(valid_time) {window_24h} = {window_start}"
    return rain.select(
        *ROW_KEY,
        *aliased_columns(
            rain_24h_mm=f"if({is_full_window}, sum(rain) {window_24h} / {10**decimal_places}, NULL)",
            total_mm=f"sum(rain) {over(_CELL_KEY, 'valid_time ROWS UNBOUNDED PRECEDING')} / {10**decimal_places}",
        ),
    )


def find_shear_episodes(df: DataFrame, threshold: int = STRONG_SHEAR_MS) -> DataFrame:
    """Group each cell's consecutive strong-shear steps into episodes. A weak, null or missing step ends an episode."""
    time_window = over(_CELL_KEY, "valid_time")
    is_consecutive = (
        f"lag(valid_time) {time_window} <=> {add_hours('valid_time', -STEP_HOURS)}"
    )
    strong_shear = derive(
        filter_shear_above(df, threshold), opens=f"int(NOT ({is_consecutive}))"
    )
    episodes = derive(strong_shear, episode=f"sum(opens) {time_window}").groupBy(
        *_CELL_KEY, "episode"
    )
    return episodes.agg(
        *aliased_columns(
            start_time="min(valid_time)", end_time="max(valid_time)", steps="count(*)"
        ),
        *aliased_columns(peak_ms="max(wind_shear_magnitude_ms)"),
        *aliased_columns(
            peak_time="min(struct(-wind_shear_magnitude_ms, valid_time)).valid_time"
        ),
    ).drop("episode")


def run_to_run_change(df: DataFrame) -> DataFrame:
    """Compute each row's change from the most recent earlier run for the same cell and valid time."""
    current_exprs = {
        "init_time": run_time(),
        "temp": as_double("temperature_2m_c"),
        "wind": as_double("wind_speed_10m_ms"),
        "rain": as_double("precipitation_mm_6hr"),
        "bearing": as_double("wind_direction_10m_deg"),
    }
    run_window = over(FORECAST_KEY, "init_time")
    with_previous = derive(
        derive(df, **current_exprs),
        **{f"previous_{name}": f"lag({name}) {run_window}" for name in current_exprs},
    )
    return with_previous.filter("previous_init_time IS NOT NULL").select(
        *ROW_KEY,
        "previous_init_time",
        *aliased_columns(
            temp_change_c="temp - previous_temp", wind_change_ms="wind - previous_wind"
        ),
        *aliased_columns(
            rain_change_mm="rain - previous_rain",
            veer_deg=turn("previous_bearing", "bearing"),
        ),
    )
