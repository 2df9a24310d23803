"""Compare forecasts with later analyses and with each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridgecast.functions import derive, aliased_columns, stack
from ridgecast.functions.numeric import as_double
from ridgecast.functions.times import hours_between, run_time
from ridgecast.operators.published import without_nan
from ridgecast.schema import ROW_KEY, FORECAST_KEY

SCORED_MEASURES = (
    "temperature_2m_c",
    "wind_speed_10m_ms",
    "pressure_msl_hpa",
    "geopotential_500hpa_m",
)


def with_analysis(
    df: DataFrame, measures: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join forecast rows to their analyses, adding ``lead_hours`` and an ``analysis_<measure>`` column per measure.

    The analysis for a valid time is the initial state of the same model's run initialised at that time.
    """
    df = derive(without_nan(df.select(*ROW_KEY, *measures)), init_time=run_time())
    analyses_df = df.filter("valid_time = init_time")
    analyses_df = analyses_df.select(
        *FORECAST_KEY,
        *aliased_columns(**{f"analysis_{name}": name for name in measures}),
    )
    forecasts_df = df.filter("valid_time > init_time")
    forecasts_df = derive(
        forecasts_df, lead_hours=f"int({hours_between('init_time', 'valid_time')})"
    )
    return forecasts_df.join(analyses_df, [*FORECAST_KEY], how)


def compute_errors_by_lead(
    df: DataFrame, measures: Sequence[str] = SCORED_MEASURES
) -> DataFrame:
    """Compute bias, MAE and RMSE per model, resolution, lead time and measure."""
    errors_df = derive(
        with_analysis(df, measures),
        **{name: f"double({name}) - analysis_{name}" for name in measures},
    )
    metric_exprs = {
        name: f"struct(count({name}) AS pairs, avg({name}) AS bias, avg(abs({name})) AS mae,"
        f" sqrt(avg({name} * {name})) AS rmse)"
        for name in measures
    }
    group_keys = ("model", "h3_res", "lead_hours")
    wide_df = errors_df.groupBy(*group_keys).agg(*aliased_columns(**metric_exprs))
    long_df = wide_df.selectExpr(
        *group_keys, stack({name: [name] for name in measures}, "measure", "score")
    )
    return long_df.filter("score.pairs > 0").select(*group_keys, "measure", "score.*")


def model_spread(df: DataFrame) -> DataFrame:
    """Compute the mean and spread of temperature across models with the same run time. Requires at least two models."""
    df = derive(df, temp=as_double("temperature_2m_c")).filter("temp IS NOT NULL")
    consensus_df = df.groupBy(*(name for name in ROW_KEY if name != "model")).agg(
        *aliased_columns(
            models="count(*)", mean_temp_c="avg(temp)", spread_c="stddev_samp(temp)"
        ),
        *aliased_columns(
            range_c="max(temp) - min(temp)",
            warmest_model="min(struct(-temp, model)).model",
        ),
    )
    return consensus_df.filter("models >= 2")
