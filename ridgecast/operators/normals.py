"""Compute weather normals per cell and hour of day, and a run's anomalies relative to them."""

from pyspark.sql import DataFrame

from ridgecast.functions import derive, aliased_columns, stack
from ridgecast.functions.times import run_time
from ridgecast.operators.published import get_latest_records, without_nan
from ridgecast.operators.skew import with_group_aggregates
from ridgecast.schema import ROW_KEY, FORECAST_KEY

NORMAL_MEASURES = (
    "temperature_2m_c",
    "wind_speed_10m_ms",
    "precipitation_mm_6hr",
    "pressure_msl_hpa",
    "geopotential_500hpa_m",
)
NORMAL_KEY = ("h3_index", "hour_of_day", "model", "h3_res")


def split_at_latest_run(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows valid before each model's latest run, and the rows of that run."""
    df = without_nan(df.select(*ROW_KEY, *NORMAL_MEASURES))
    df = derive(df, init_time=run_time(), hour_of_day="hour(valid_time)")
    df = with_group_aggregates(df, ["model"], "h3_index", latest="max(init_time)")
    return df.filter("valid_time < latest"), df.filter("init_time = latest")


def normals(history_df: DataFrame) -> DataFrame:
    """Compute each measure's count, mean and sample standard deviation, using the latest run for each valid time."""
    stat_exprs = {
        f"{stat}_{name}": f"{agg}(double({name}))"
        for name in NORMAL_MEASURES
        for stat, agg in {
            "samples": "count",
            "normal": "avg",
            "spread": "stddev_samp",
        }.items()
    }
    return (
        get_latest_records(history_df, FORECAST_KEY)
        .groupBy(*NORMAL_KEY)
        .agg(*aliased_columns(**stat_exprs))
    )


def compute_anomalies(forecast_df: DataFrame, normals_df: DataFrame) -> DataFrame:
    """Return one row per forecast row and measure, with the normal and anomaly for its cell and hour if available."""
    exprs_by_measure = {
        name: [
            name,
            f"coalesce(samples_{name}, 0L)",
            f"normal_{name}",
            f"spread_{name}",
            f"{name} - normal_{name}",
        ]
        for name in NORMAL_MEASURES
    }
    return forecast_df.join(normals_df, [*NORMAL_KEY], "left").selectExpr(
        *("model", "init_time", "h3_res", "h3_index", "valid_time"),
        stack(
            exprs_by_measure,
            "measure",
            "forecast_value",
            "samples",
            "normal",
            "spread",
            "anomaly",
        ),
    )
