"""Aggregations over published rows. Each uses map-side partial aggregation before the shuffle."""

from pyspark.sql import DataFrame

from ridgecast.functions import derive, aliased_columns, over, stack
from ridgecast.functions.numeric import as_double
from ridgecast.functions.times import run_time
from ridgecast.operators.extracts import get_region_rows
from ridgecast.operators.published import get_latest_records, without_nan
from ridgecast.schema import (
    DIRECTION_MEASURES,
    PARTITION_COLUMNS,
    PUBLISHED_RUN_KEY,
    FORECAST_KEY,
    get_measure_columns,
)

_TEMPERATURE = as_double("temperature_2m_c")
_RAIN = as_double("precipitation_mm_6hr")
_MAX_WIND = f"max({as_double('wind_speed_10m_ms')})"
_TEMPERATURE_AGGREGATES = {
    "min_temp_c": f"min({_TEMPERATURE})",
    "mean_temp_c": f"avg({_TEMPERATURE})",
    "max_temp_c": f"max({_TEMPERATURE})",
}

# Maps each indicator to its measure and band conditions. The first matching condition determines the band.
WEATHER_CLASSES = {
    "stability": (
        "temp_diff_850hpa_2m_c",
        {
            "highly_unstable": "< -15",
            "conditionally_unstable": "< -5",
            "neutral": "<= 0",
            "inversion": "> 0",
        },
    ),
    "shear": (
        "wind_shear_magnitude_ms",
        {"weak": "< 5", "moderate": "<= 10", "strong": "> 10"},
    ),
    "vertical_motion": (
        "vertical_velocity_500hpa_pas",
        {
            "strong_ascent": "< -0.5",
            "weak_ascent": "< 0",
            "weak_descent": "<= 0.5",
            "subsidence": "> 0.5",
        },
    ),
    "pattern": (
        "geopotential_anomaly_500hpa_m",
        {"trough": "< 0", "normal": "= 0", "ridge": "> 0"},
    ),
}
COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
PERCENTILES = (1, 10, 50, 90, 99)

# A KLL sketch of this size has a rank error below 0.03% with 99% confidence.
_SKETCH_SIZE = 12_000


def daily_mean(df: DataFrame) -> DataFrame:
    """Compute the mean 2 m temperature per model, resolution and run date."""
    grouped = df.groupBy("model", "h3_res", "run_date")
    return grouped.agg(
        *aliased_columns(
            n_values=f"count({_TEMPERATURE})", mean_temp_c=f"avg({_TEMPERATURE})"
        )
    )


def aggregate_daily_by_cell(df: DataFrame) -> DataFrame:
    """Compute min, mean and max temperature, total rainfall and max wind speed per cell and forecast day."""
    grouped = df.groupBy(
        *PARTITION_COLUMNS, "h3_index", *aliased_columns(valid_date="date(valid_time)")
    )
    return grouped.agg(
        *aliased_columns(
            times="count(*)",
            **_TEMPERATURE_AGGREGATES,
            rain_mm=f"sum({_RAIN})",
            max_wind_ms=_MAX_WIND,
        )
    )


def region_summary(df: DataFrame, region_cells: DataFrame) -> DataFrame:
    """Aggregate temperature, rainfall and wind over each region's cells, per run and valid time."""
    grouped = get_region_rows(
        df, region_cells, get_measure_columns(df.columns)
    ).groupBy("region_id", *PUBLISHED_RUN_KEY, "valid_time")
    return grouped.agg(
        *aliased_columns(
            cells="count(*)",
            **_TEMPERATURE_AGGREGATES,
            mean_rain_mm=f"avg({_RAIN})",
            max_wind_ms=_MAX_WIND,
        ),
        *aliased_columns(
            mean_u_ms="avg(wind_u_10m_ms)", mean_v_ms="avg(wind_v_10m_ms)"
        ),
    )


def weather_classes(df: DataFrame) -> DataFrame:
    """Count the cells in each band of each indicator, per partition and valid time."""
    band_index_exprs = {}
    count_exprs = {}
    stack_args = []
    for indicator, (measure, conditions) in WEATHER_CLASSES.items():
        when_clauses = " ".join(
            f"WHEN {measure} {condition} THEN {i}"
            for i, condition in enumerate(conditions.values())
        )
        band_index_exprs[indicator] = f"CASE {when_clauses} ELSE {len(conditions)} END"
        for i, band in enumerate([*conditions, "unknown"]):
            count_exprs[f"{indicator}_{band}"] = f"count_if({indicator} = {i})"
            stack_args.append(f"'{indicator}', '{band}', {indicator}_{band}")
    keys = (*PARTITION_COLUMNS, "valid_time")
    band_counts = (
        derive(without_nan(df), **band_index_exprs)
        .groupBy(*keys)
        .agg(*aliased_columns(**count_exprs))
    )
    unpivot_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (indicator, band, cells)"
    )
    return band_counts.selectExpr(*keys, unpivot_expr).filter("cells > 0")


def quality(df: DataFrame) -> DataFrame:
    """Count missing rows, missing values in populated measures, and out-of-range values per partition."""
    measures = get_measure_columns(df.columns)
    is_invalid_direction = " OR ".join(
        f"{name} NOT BETWEEN 0 AND 360" for name in DIRECTION_MEASURES
    )
    range_checks = {
        "negative_humidity": "count_if(specific_humidity_gkg < 0)",
        "negative_rain": "count_if(precipitation_mm_6hr < 0)",
        "bad_directions": f"count_if({is_invalid_direction})",
    }
    value_stats = without_nan(df).groupBy(*PARTITION_COLUMNS)
    value_stats = value_stats.agg(
        *aliased_columns(n_rows="count(*)", **range_checks),
        *aliased_columns(
            measures=" + ".join(f"int(count({name}) > 0)" for name in measures)
        ),
        *aliased_columns(valued=" + ".join(f"count({name})" for name in measures)),
    )
    distinct_counts = df.groupBy(*PARTITION_COLUMNS).agg(
        *aliased_columns(
            cells="count(DISTINCT h3_index)", times="count(DISTINCT valid_time)"
        )
    )
    return value_stats.join(distinct_counts, [*PARTITION_COLUMNS]).selectExpr(
        *PARTITION_COLUMNS,
        *("n_rows", "cells", "times", "cells * times - n_rows AS absent_rows"),
        *("measures", "measures * n_rows - valued AS missing_values", *range_checks),
    )


def quantiles(df: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate percentiles of every non-directional measure."""
    measures = [
        name
        for name in get_measure_columns(df.columns)
        if name not in DIRECTION_MEASURES
    ]
    fractions = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    stats_exprs = {
        name: f"struct(count({name}) AS n_values, min({name}) AS min_value, max({name}) AS max_value,"
        f" kll_sketch_agg_float({name}, {_SKETCH_SIZE}) AS sketch)"
        for name in measures
    }
    sketches = (
        without_nan(df).groupBy("model", "h3_res").agg(*aliased_columns(**stats_exprs))
    )
    unpivoted = sketches.selectExpr(
        "model",
        "h3_res",
        stack({name: [name] for name in measures}, "measure", "figures"),
    )
    estimates = f"kll_sketch_get_quantile_float(figures.sketch, array({fractions}))"
    return derive(
        unpivoted.filter("figures.n_values > 0"), estimates=estimates
    ).selectExpr(
        *(
            "model",
            "h3_res",
            "measure",
            "figures.n_values",
            "figures.min_value",
            "figures.max_value",
        ),
        *(
            f"estimates[{i}] AS p{percentile:02d}"
            for i, percentile in enumerate(PERCENTILES)
        ),
    )


def wind_rose(df: DataFrame) -> DataFrame:
    """Compute wind frequency and mean speed per cell and compass sector, using the latest run for each valid time."""
    cell_key = ("model", "h3_res", "h3_index")
    wind_exprs = {
        "speed": as_double("wind_speed_10m_ms"),
        "bearing": as_double("wind_direction_10m_deg"),
    }
    latest_winds = get_latest_records(
        df.select(*FORECAST_KEY, *aliased_columns(init_time=run_time(), **wind_exprs)),
        FORECAST_KEY,
    )
    sector_width = 360 / len(COMPASS_SECTORS)
    sector_index = f"int(pmod(floor((bearing % 360 + {sector_width / 2}) / {sector_width}), {len(COMPASS_SECTORS)}))"
    sector = f"if(speed = 0, 'calm', array{COMPASS_SECTORS}[{sector_index}])"
    grouped = latest_winds.dropna(subset=[*wind_exprs]).groupBy(
        *cell_key, *aliased_columns(sector=sector)
    )
    return grouped.agg(
        *aliased_columns(times="count(*)", mean_speed_ms="avg(speed)")
    ).selectExpr(
        *cell_key,
        "sector",
        "times",
        f"times / sum(times) {over(cell_key)} AS share",
        "mean_speed_ms",
    )


def fitted_lapse_rate(df: DataFrame, terrain: DataFrame) -> DataFrame:
    """Fit a least-squares regression of published temperature on elevation, per partition and valid time."""
    elevations = terrain.selectExpr("h3_index", f"{as_double('elev')} AS elev").dropna()
    samples = (
        derive(df, warmth=_TEMPERATURE)
        .filter("warmth IS NOT NULL")
        .join(elevations, "h3_index")
    )
    elevation_varies = "min(elev) < max(elev)"
    temperature_varies = "min(warmth) < max(warmth)"
    return samples.groupBy(*PARTITION_COLUMNS, "valid_time").agg(
        *aliased_columns(
            cells="count(*)",
            lapse_c_per_km=f"if({elevation_varies}, 1000 * regr_slope(warmth, elev), NULL)",
            sea_level_c=f"if({elevation_varies}, regr_intercept(warmth, elev), NULL)",
            r_squared=f"if({elevation_varies} AND {temperature_varies}, regr_r2(warmth, elev), NULL)",
        )
    )
