"""Cluster rows into weather regimes by stability, shear, wind and upper-air pattern."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from ridgecast.functions import derive
from ridgecast.functions.numeric import number
from ridgecast.learning.scaling import (
    Scaling,
    feature_vector,
    fit_scaling,
    standardise_features,
)

FEATURES = (
    "temp_diff_850hpa_2m_c",
    "wind_shear_magnitude_ms",
    "wind_speed_10m_ms",
    "geopotential_anomaly_500hpa_m",
)

# Fitting stops once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Regimes:
    """The centroids of the weather regimes, in standardised feature space."""

    scaling: Scaling
    centres: Sequence[Sequence[float]]
    has_converged: bool = True


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are missing any of the four features."""
    return df.dropna(subset=[*FEATURES])


def fit(
    df: DataFrame, n_clusters: int = 8, seed: int = 1, max_steps: int = 200
) -> Regimes:
    """Fit up to ``n_clusters`` centroids with k-means, ordered from least to most stable air."""
    scaling = fit_scaling(df, FEATURES)
    if not scaling:
        return Regimes(scaling, [[]])
    kmeans = KMeans(
        k=n_clusters, seed=seed, tol=_CONVERGENCE_TOLERANCE, maxIter=max_steps
    ).fit(df.select(feature_vector(scaling)))
    if not (has_converged := kmeans.summary.numIter < max_steps):
        log.warning("The weather types had not settled after %d steps.", max_steps)
    return Regimes(
        scaling,
        sorted(centroid.tolist() for centroid in kmeans.clusterCenters()),
        has_converged,
    )


def label(df: DataFrame, model: Regimes) -> DataFrame:
    """Add the index of the nearest centroid as ``regime`` and the squared distance to it as ``sq_distance``."""
    scaled_exprs = {
        f"scaled_{i}": expr
        for i, expr in enumerate(standardise_features(model.scaling))
    }

    def squared_distance(centroid: Sequence[float]) -> str:
        diffs = (
            f"({name} - {number(coordinate)})"
            for name, coordinate in zip(scaled_exprs, centroid)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs) or "0D"

    df = derive(
        derive(df, **scaled_exprs),
        distances=f"array({', '.join(map(squared_distance, model.centres))})",
    )
    min_distance = "array_min(distances)"
    labelled_df = derive(
        df,
        regime=f"int(array_position(distances, {min_distance})) - 1",
        sq_distance=min_distance,
    )
    return labelled_df.drop("distances", *scaled_exprs)
