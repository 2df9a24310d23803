"""Tests for order statistics, time series with gaps, quantile sketches and ML models."""

import statistics
from datetime import date

import numpy as np
import pytest

from ridgecast.learning import lead_bias, rain_chance, regimes
from ridgecast.operators import ordered, series
from ridgecast.plans import training
from ridgecast.queries import analytics
from ridgecast.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    at_hour,
    collect_by_key,
    read_sample_table,
    table,
)


def test_medians_are_exact(spark):
    rng = np.random.default_rng(8)
    groups = [
        [5],
        [1, 2],
        [-3, 0, 0, 9e9],
        [2, 2, 2, 7],
        [1000.1, 1000.2, 1000.3, 1000.4],
    ]
    groups += [
        rng.integers(-bound, bound, size).tolist()
        for bound in (3, 10**6)
        for size in (100, 101)
    ]
    rows = [
        {"id": group_id, "x": x}
        for group_id, values in enumerate(groups)
        for x in [*values, None]
    ]
    actual = collect_by_key(
        ordered.compute_exact_medians(
            table(spark, "id int, x double", rows), ["id"], "x"
        ),
        "id",
    )
    for group_id, values in enumerate(groups):
        assert actual[group_id][1:] == (
            len(values),
            max(values),
            statistics.median(values),
        )


def test_finds_sequence_gaps_within_and_between_blocks(spark):
    sequence_df = table(
        spark,
        "model string, x bigint",
        [{"x": x} for x in (-2, 0, 1, 1, 1023, 1024, 5000, 5002)],
    )
    actual = sorted(
        row[1:]
        for row in ordered.find_sequence_gaps(sequence_df, ["model"], "x").collect()
    )
    assert actual == [(-1, -1), (2, 1022), (1025, 4999), (5001, 5001)]


def create_single_cell_forecast(spark, measure, values_by_hour):
    rows = [
        {"h3_index": 1, "valid_time": at_hour(hour), measure: value}
        for hour, value in values_by_hour.items()
    ]
    return table(spark, "published_forecast", rows)


def test_24h_rain_accumulation_requires_exactly_four_steps(spark):
    rain_by_hour = {0: 0.1, 3: 5, 6: 0.2, 12: 0.3, 18: -0.1, 24: float("nan"), 30: 1}
    rows = (
        series.compute_rain_accumulation(
            create_single_cell_forecast(spark, "precipitation_mm_6hr", rain_by_hour)
        )
        .orderBy("valid_time")
        .collect()
    )
    assert [row.rain_24h_mm for row in rows] == [None, None, None, None, 0.5, None]
    assert [row.total_mm for row in rows] == [0.1, 5.1, 5.3, 5.6, 5.5, 6.5]


def test_shear_episode_ends_on_low_value_nan_or_missing_step(spark):
    shear_by_hour = {
        0: 11,
        6: 15,
        12: 15,
        18: 10,
        24: 12,
        30: float("nan"),
        36: 13,
        48: 14,
    }
    episodes = (
        series.find_shear_episodes(
            create_single_cell_forecast(spark, "wind_shear_magnitude_ms", shear_by_hour)
        )
        .orderBy("start_time")
        .collect()
    )
    assert [(row.steps, row.peak_time) for row in episodes] == [
        (3, at_hour(6)),
        *((1, at_hour(h)) for h in (24, 36, 48)),
    ]


def test_percentiles_are_input_values_within_rank_tolerance(spark, large_data_dir):
    forecast_groups = (
        read_sample_table(large_data_dir, "published_forecast")
        .to_pandas()
        .groupby(["model", "h3_res"])
    )
    rows = analytics.measure_quantiles(spark, large_data_dir).collect()
    assert len({row.measure for row in rows}) == 19
    for row in rows:
        values = np.sort(
            forecast_groups.get_group((row.model, row.h3_res))[row.measure].dropna()
        )
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for percentile in (1, 10, 50, 90, 99):
            ranks = np.flatnonzero(values == row[f"p{percentile:02d}"]) + 1
            assert (
                np.abs(ranks - percentile / 100 * len(values)).min()
                <= 0.001 * len(values) + 1
            )


def test_bias_correction_reduces_train_and_holdout_mse(spark, large_data_dir, tmp_path):
    result_pdf = (
        analytics.lead_bias_correction(spark, large_data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert np.isfinite(result_pdf.corrected_c).all()
    squared_errors = (
        result_pdf[["forecast_c", "corrected_c"]].sub(result_pdf.analysis_c, axis=0)
        ** 2
    )
    train_mse = squared_errors[result_pdf.is_training].groupby(result_pdf.model).mean()
    holdout_mse = squared_errors[~result_pdf.is_training].mean()
    assert (train_mse.corrected_c <= train_mse.forecast_c).all()
    assert holdout_mse.corrected_c < holdout_mse.forecast_c

    long_lead_df = table(
        spark,
        "model string, lead_hours int, forecast_c float",
        [{"lead_hours": 48, "forecast_c": 3}],
    )
    assert (
        lead_bias.apply_bias_correction(
            long_lead_df, training.ModelStore(spark, str(tmp_path)).lead_bias.read()
        )
        .first()
        .corrected_c
        == 3
    )


def test_rain_probabilities_are_calibrated_and_outperform_base_rate(
    spark, large_data_dir, tmp_path
):
    predictions_df = analytics.rain_probability(spark, large_data_dir, str(tmp_path))
    result_pdf = predictions_df.toArrow().to_pandas()
    assert result_pdf.rain_chance.between(0, 1).all()
    train_pdf = result_pdf[result_pdf.is_training]
    holdout_pdf = result_pdf[~result_pdf.is_training & result_pdf.is_wet.notna()]
    base_rate = train_pdf.is_wet.mean()
    assert train_pdf.rain_chance.mean() == pytest.approx(base_rate, abs=0.02)
    assert ((holdout_pdf.rain_chance - holdout_pdf.is_wet) ** 2).mean() <= 0.9 * (
        (base_rate - holdout_pdf.is_wet) ** 2
    ).mean()

    model = training.ModelStore(spark, str(tmp_path)).load(rain_chance.RainModel)
    rescored_df = rain_chance.predict(
        Tables(spark, large_data_dir)["published_forecast"].where("h3_res = 5"), model
    )
    assert_same_rows(
        rescored_df.select("rain_chance"), predictions_df.select("rain_chance")
    )


def test_regime_clusters_are_compact_and_labels_match_saved_centroids(
    spark, data_dir, tmp_path
):
    labels_pdf = (
        analytics.weather_regimes(spark, data_dir, str(tmp_path)).toArrow().to_pandas()
    )
    forecast_pdf = (
        read_sample_table(data_dir, "published_forecast")
        .to_pandas()
        .query("h3_res == 5")
    )
    joined_pdf = forecast_pdf.dropna(subset=[*regimes.FEATURES]).merge(
        labels_pdf, how="outer", validate="1:1"
    )
    features = joined_pdf[[*regimes.FEATURES]].to_numpy(float)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        training.ModelStore(spark, str(tmp_path)).load(regimes.Regimes).centres
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) <= 8 and joined_pdf.sq_distance.mean() <= 2
    np.testing.assert_array_equal(joined_pdf.regime, squared_distances.argmin(axis=1))
    np.testing.assert_allclose(joined_pdf.sq_distance, squared_distances.min(axis=1))
    for regime, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(
                features[joined_pdf.regime == regime].mean(axis=0) - centroid
            )
            <= 0.1
        )


@pytest.mark.parametrize(
    ("rain", "chance"), [([None, None], None), ([0, 0], 0), ([0, 5, 5, 5], 0.75)]
)
def test_rain_probability_handles_degenerate_training_data(
    spark, tmp_path, rain, chance
):
    forecast_df = create_single_cell_forecast(
        spark, "precipitation_mm_6hr", dict(enumerate(rain))
    )
    predictions_df = training.train_rain_chance(
        forecast_df, str(tmp_path), date(2027, 1, 1)
    ).rows
    assert [row.rain_chance for row in predictions_df.collect()] == pytest.approx(
        [chance] * len(rain)
    )


def test_rain_probability_stays_finite_on_separable_data(spark, tmp_path):
    rows = [
        {"precipitation_mm_6hr": 9 * (i < 3), "pressure_msl_hpa": 990 + i}
        for i in range(10)
    ]
    result = training.train_rain_chance(
        table(spark, "published_forecast", rows), str(tmp_path), date(2027, 1, 1)
    )
    probabilities = [
        row.rain_chance for row in result.rows.orderBy("pressure_msl_hpa").collect()
    ]
    assert probabilities == sorted(probabilities, reverse=True)
    assert np.mean(probabilities) == pytest.approx(0.3, abs=0.02)


@pytest.mark.parametrize("winds", [[], [3, 3], [3, 3, 8]])
def test_regime_clustering_handles_very_few_rows(spark, tmp_path, winds):
    rows = [
        dict.fromkeys(regimes.FEATURES, 0.1) | {"wind_speed_10m_ms": wind}
        for wind in [*winds, float("nan")]
    ]
    labels = training.train_regimes(
        table(spark, "published_forecast", rows), str(tmp_path)
    ).collect()
    assert [row.sq_distance for row in labels] == pytest.approx([0] * len(winds))
    assert len({row.regime for row in labels}) == len(set(winds))


def test_fit_reports_non_convergence_at_max_steps(spark, data_dir, caplog):
    forecast_df = Tables(spark, data_dir)["published_forecast"]
    assert not regimes.fit(
        regimes.filter_complete_rows(forecast_df), max_steps=1
    ).has_converged
    assert not rain_chance.fit(
        rain_chance.add_wet_label(forecast_df).where("is_wet IS NOT NULL"), max_steps=1
    ).has_converged
    assert "had not settled" in caplog.text and "had not converged" in caplog.text
