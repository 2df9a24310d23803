"""Enrich events that have a location and a timestamp with forecast values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgecast.functions import cell_geometry, derive, aliased_columns, over
from ridgecast.functions.numeric import lerp
from ridgecast.functions.times import EPOCH, add_hours, run_time, seconds_between
from ridgecast.operators.extracts import select_resolution
from ridgecast.operators.id_ranges import prune_to_cells
from ridgecast.operators.published import get_latest_records
from ridgecast.operators.skew import broadcast_if_small, with_salt
from ridgecast.schema import DEFAULT_RESOLUTION, RUN_KEY, STEP_HOURS
from ridgecast.session import checkpoint, ship_package

INSTANTANEOUS_MEASURES = (
    "temperature_2m_c",
    "wind_u_10m_ms",
    "wind_v_10m_ms",
    "pressure_msl_hpa",
)
ACCUMULATED_MEASURES = ("precipitation_mm_6hr",)

_STEP_SECONDS = 3600 * STEP_HOURS


def _epoch_hour_expr(time_col: str) -> str:
    return f"floor({seconds_between(EPOCH, time_col)} / 3600)"


def _build_step_intervals(df: DataFrame) -> DataFrame:
    """Add the next step's measures as ``later``, dropping rows that are not on a step or have no next step."""
    lead_seconds = seconds_between("init_time", "valid_time")
    steps_df = derive(df, init_time=run_time()).filter(
        f"{lead_seconds} >= 0 AND {lead_seconds} % {_STEP_SECONDS} = 0"
    )
    next_step_expr = f"lead(struct(valid_time, {', '.join(INSTANTANEOUS_MEASURES + ACCUMULATED_MEASURES)}))"
    steps_df = derive(
        steps_df, later=f"{next_step_expr} {over(['h3_index', *RUN_KEY], 'valid_time')}"
    )
    return steps_df.filter(f"later.valid_time = {add_hours('valid_time', STEP_HOURS)}")


def join_forecast_to_events(
    events_df: DataFrame,
    published_df: DataFrame,
    time_col: str = "event_time",
    res: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Return one row per event and model with a forecast for the event's cell and time.

    Events need ``lat``, ``lon`` and a UTC timestamp in ``time_col``. Adds ``h3_index``, ``model``, ``init_time`` and
    five measures. Uses each model's latest run that covers the cell at the steps before and after the event, which
    excludes runs that started after it. Precipitation comes from the step containing the event; the other measures
    are linearly interpolated in time. An event with no forecast, location or timestamp yields one row with nulls.

    Runs start on the hour, so the run is selected once per cell and hour instead of ranking per event. The join
    is salted to handle skew when many events share a cell and hour.
    """
    ship_package(events_df.sparkSession)
    keyed_events_df = events_df.select(
        F.struct("*").alias("event"),
        cell_geometry.latlon_to_cell("lat", "lon", res).alias("h3_index"),
    )
    keyed_events_df = checkpoint(
        with_salt(
            derive(keyed_events_df, hour=_epoch_hour_expr(f"event.{time_col}")),
            "monotonically_increasing_id()",
        )
    )
    join_keys_df = checkpoint(
        keyed_events_df.select("h3_index", "hour", "salt").dropna().distinct()
    )

    cells_df = broadcast_if_small(join_keys_df.select("h3_index").distinct())
    forecast_df = select_resolution(
        prune_to_cells(published_df, cells_df),
        INSTANTANEOUS_MEASURES + ACCUMULATED_MEASURES,
        res,
    )
    forecast_df = forecast_df.join(cells_df, "h3_index", "left_semi")
    hours_expr = f"explode(sequence({_epoch_hour_expr('valid_time')}, {_epoch_hour_expr('later.valid_time')} - 1))"
    candidates_df = derive(_build_step_intervals(forecast_df), hour=hours_expr).join(
        join_keys_df, ["h3_index", "hour"], "left_semi"
    )
    latest_df = get_latest_records(candidates_df, ("h3_index", "hour", "model")).join(
        join_keys_df, ["h3_index", "hour"]
    )

    step_fraction = (
        f"{seconds_between('valid_time', f'event.{time_col}')} / {_STEP_SECONDS}"
    )
    measure_exprs = {
        name: lerp(f"double({name})", f"double(later.{name})", step_fraction)
        for name in INSTANTANEOUS_MEASURES
    }
    measure_exprs |= {name: f"later.{name}" for name in ACCUMULATED_MEASURES}
    event_cols = (
        F.col("event")[name].alias(name)
        for name in events_df.drop("h3_index", *RUN_KEY, *measure_exprs).columns
    )
    return keyed_events_df.join(latest_df, join_keys_df.columns, "left").select(
        *event_cols, "h3_index", *RUN_KEY, *aliased_columns(**measure_exprs)
    )
