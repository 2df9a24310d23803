"""Standardise features to zero mean and unit variance."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgecast.functions import aliased_columns
from ridgecast.functions.numeric import finite_or_null, number

# Maps each non-constant feature to its mean and population standard deviation.
Scaling = dict[str, Sequence[float]]


def fit_scaling(df: DataFrame, features: Sequence[str]) -> Scaling:
    """Compute each feature's mean and standard deviation, omitting uninformative (constant or all-missing) features."""
    stat_exprs = {
        name: f"array(avg({finite_or_null(name)}), stddev_pop({finite_or_null(name)}))"
        for name in features
    }
    stats = df.agg(*aliased_columns(**stat_exprs)).first().asDict()
    return {name: (mean, stddev) for name, (mean, stddev) in stats.items() if stddev}


def standardise_features(scaling: Scaling) -> list[str]:
    """Return a z-score SQL expression for each feature. Missing values are imputed with the mean."""
    return [
        f"coalesce(({finite_or_null(name)} - {number(mean)}) / {number(stddev)}, 0D)"
        for name, (mean, stddev) in scaling.items()
    ]


def feature_vector(scaling: Scaling) -> Column:
    """Assemble the standardised features into the ``features`` vector column that Spark ML estimators expect."""
    return array_to_vector(
        F.expr(f"array({', '.join(standardise_features(scaling))})")
    ).alias("features")
