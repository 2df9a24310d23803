"""Predict rain probability for forecast models without precipitation output, by training on those that have it."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from ridgecast.functions import derive, aliased_columns
from ridgecast.functions.numeric import nan_to_null, number
from ridgecast.learning.scaling import (
    Scaling,
    feature_vector,
    fit_scaling,
    standardise_features,
)
from ridgecast.operators.rain_areas import WET_THRESHOLD_MM
from ridgecast.schema import DIRECTION_MEASURES, MEASURES

# Models without precipitation also lack vertical velocity. Directions are circular, and two measures are redundant.
_EXCLUDED_MEASURES = {
    "precipitation_mm_6hr",
    "vertical_velocity_500hpa_pas",
    *DIRECTION_MEASURES,
    "temperature_850hpa_c",
    "geopotential_500hpa_m",
}
FEATURES = tuple(name for name in MEASURES if name not in _EXCLUDED_MEASURES)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RainModel:
    """A logistic regression model. Without ``weights``, it predicts the training base rate, ``wet_share``."""

    wet_share: float | None
    scaling: Scaling
    intercept: float = 0.0
    weights: tuple[float, ...] = ()
    has_converged: bool = True


def add_wet_label(df: DataFrame) -> DataFrame:
    """Add the ``is_wet`` label, which is null where precipitation is missing."""
    return derive(
        df, is_wet=f"{nan_to_null('precipitation_mm_6hr')} >= {WET_THRESHOLD_MM}"
    )


def fit(training_df: DataFrame, max_steps: int = 100) -> RainModel:
    """Fit the model on rows with a non-null ``is_wet`` label."""
    wet_share = training_df.selectExpr("avg(int(is_wet))").first()[0]
    scaling = fit_scaling(training_df, FEATURES)
    if wet_share in (None, 0, 1) or not scaling:
        return RainModel(wet_share, scaling)
    examples_df = training_df.select(
        feature_vector(scaling), *aliased_columns(label="double(is_wet)")
    )
    lr_model = LogisticRegression(regParam=1e-3, maxIter=max_steps, tol=1e-4).fit(
        examples_df
    )
    if not (has_converged := lr_model.summary.totalIterations < max_steps):
        log.warning("The chance of rain had not converged after %d steps.", max_steps)
    return RainModel(
        wet_share,
        scaling,
        lr_model.intercept,
        tuple(lr_model.coefficients.toArray().tolist()),
        has_converged,
    )


def predict(df: DataFrame, model: RainModel) -> DataFrame:
    """Add ``rain_chance`` to every row, including rows with missing features."""
    if not model.weights:
        return derive(
            df,
            rain_chance=(
                "double(NULL)" if model.wet_share is None else number(model.wet_share)
            ),
        )
    terms = (
        f"{number(weight)} * {feature}"
        for weight, feature in zip(model.weights, standardise_features(model.scaling))
    )
    return derive(
        df,
        rain_chance=f"1 / (1 + exp(-({number(model.intercept)} + {' + '.join(terms)})))",
    )


def scores(predictions_df: DataFrame, model: RainModel) -> DataFrame:
    """Compute the mean squared error (Brier score) of the predictions and of a constant ``wet_share`` baseline."""
    predictions = {
        "mse": "rain_chance",
        "mse_of_wet_share": number(model.wet_share or 0.0),
    }
    metrics = {
        name: f"avg(pow({prediction} - int(is_wet), 2))"
        for name, prediction in predictions.items()
    }
    return predictions_df.agg(*aliased_columns(n_rows="count(is_wet)", **metrics))
