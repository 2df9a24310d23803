"""Archive-wide analytics: summaries, time series, forecast verification and ML-based corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridgecast.operators import grid, series, summaries, verification
from ridgecast.operators import rain_areas as areas
from ridgecast.plans import training
from ridgecast.schema import GRID_KEY, PUBLISHED_RUN_KEY
from ridgecast.session import new_scratch_path
from ridgecast.sources.tables import Tables

# By default, the correction models train on data before this date.
TRAINING_CUTOFF = date(2026, 4, 10)
_OUTPUT_KEY = (*PUBLISHED_RUN_KEY, "h3_index", "valid_time")


def _read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["published_forecast"]


def published_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition for missing rows, missing values and out-of-range values."""
    return summaries.quality(_read_published(spark, data_dir))


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean 2 m temperature by model, resolution and run date."""
    return summaries.daily_mean(_read_published(spark, data_dir))


def weather_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells in each class of stability, shear, vertical motion and upper-air pattern."""
    return summaries.weather_classes(_read_published(spark, data_dir))


def daily_cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily minimum and maximum temperature, total rain and maximum wind speed per cell."""
    return summaries.aggregate_daily_by_cell(_read_published(spark, data_dir))


def measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of each measure, for use in colour scales and extreme-value thresholds."""
    return summaries.quantiles(_read_published(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed by cell and compass sector."""
    return summaries.wind_rose(_read_published(spark, data_dir))


def fitted_lapse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the empirical lapse rate of the published temperatures."""
    tables = Tables(spark, data_dir)
    return summaries.fitted_lapse_rate(
        tables["published_forecast"], tables["cell_terrain"]
    )


def rain_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's rolling 24-hour rain total and its cumulative total since the start of the run."""
    return series.compute_rain_accumulation(_read_published(spark, data_dir))


def shear_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cell's contiguous periods of wind shear above 10 m/s."""
    return series.find_shear_episodes(_read_published(spark, data_dir))


def run_to_run_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast change between successive runs for the same cell and valid time."""
    return series.run_to_run_change(_read_published(spark, data_dir))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's errors by lead time, verified against the initial states of its later runs."""
    return verification.compute_errors_by_lead(_read_published(spark, data_dir))


def model_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multi-model consensus temperature and the spread between models."""
    return verification.model_spread(_read_published(spark, data_dir))


def forecast_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-cell climatological normals and return the anomalies of each model's latest run."""
    return training.compare_with_normals(
        _read_published(spark, data_dir), output or new_scratch_path(spark, "normals")
    )


def rain_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected rain areas in each ingested forecast step."""
    tables = Tables(spark, data_dir)
    rain_df = tables["forecast_grid"].select(*GRID_KEY, "apcp")
    return areas.find_rain_areas(
        grid.mask_invalid_values(rain_df, tables["forecast_models"])
    )


def lead_bias_correction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    before: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Correct forecast temperatures for each model's historical lead-time bias."""
    result = training.train_lead_bias(
        _read_published(spark, data_dir),
        output or new_scratch_path(spark, "bias"),
        before,
    )
    return result.rows.select(
        *_OUTPUT_KEY, "forecast_c", "analysis_c", "is_training", "corrected_c"
    )


def rain_probability(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    before: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the rain probability for every row, including models that do not publish precipitation."""
    result = training.train_rain_chance(
        _read_published(spark, data_dir),
        output or new_scratch_path(spark, "rain"),
        before,
    )
    return result.rows.select(*_OUTPUT_KEY, "is_wet", "is_training", "rain_chance")


def weather_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the archive into eight weather regimes and return each row's regime."""
    labelled_df = training.train_regimes(
        _read_published(spark, data_dir), output or new_scratch_path(spark, "regimes")
    )
    return labelled_df.select(*_OUTPUT_KEY, "regime", "sq_distance")
