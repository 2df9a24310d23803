"""Minimum covariance determinant (MCD) estimation for many groups at once, in Spark SQL.

The estimate is the mean and covariance of the fixed-size subset of a group's rows whose covariance has the
smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): compute each
row's Mahalanobis distance, then re-estimate from the nearest rows. The steps run from two initial estimates,
the median and the mean (Olive and Hawkins, 2010), and the fit with the lower determinant is selected.

A group's rows are never sorted or collected. Each step sums their moments into narrow distance buckets (shells)
using map-side partial aggregation, then takes buckets in order of distance until it reaches the support fraction.
"""

import math
import warnings
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

from ridgecast.functions import derive, aliased_columns, over
from ridgecast.operators.skew import Lookup, join_lookup

SHELLS_PER_E_FOLD = 32
LOG_DETERMINANT_TOLERANCE = 0.01
_FIT_KEYS = ("fit_group", "start")


def quantise_feature(expression: str) -> str:
    """Return SQL that rounds a feature to a multiple of 1/256, making sums exact in any order and cardinality low."""
    return f"rint(({expression}) * 256) / 256"


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile, using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist().cdf(
        ((value / degrees_of_freedom) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
    )


class RobustCovariance:
    """MCD estimator for rows with the columns ``fit_group``, ``row_key`` and the features ``x0``, ``x1`` and so on.

    ``min_stddevs`` gives each feature's minimum standard deviation. Its square is added to the variance,
    which keeps the covariance invertible when a feature is constant across most rows. ``support`` is the fraction
    of each group treated as inliers. ``row_key`` is used only to spread skewed groups across tasks.
    """

    def __init__(
        self, min_stddevs: Sequence[float], support: float = 0.75, max_steps: int = 30
    ):
        if not 0.5 <= support < 1:
            raise ValueError("The support must be at least 0.5 and less than 1.")
        self._floors = min_stddevs
        self._support = support
        self._max_steps = max_steps
        self._axes = range(len(min_stddevs))
        self._pairs = [(i, j) for i in self._axes for j in range(i + 1)]
        # Consistency factor: the central subset of a normal distribution underestimates its variance by this ratio.
        self._widening = support / _chi_square_cdf(
            chi_square_quantile(support, len(min_stddevs)), len(min_stddevs) + 2
        )

    def fit(self, df: DataFrame) -> DataFrame:
        """Return each group's centre ``m<i>``, Cholesky factor ``l<i>_<j>`` and ``log_determinant``.

        Iterates until every fit's determinant has converged, or stops with a warning after ``max_steps``.
        """
        fits = Lookup.of(self._starts(df))
        exploded_df = derive(df, start="explode(array('median', 'mean'))")
        for _ in range(self._max_steps):
            fits = Lookup.of(self._concentrate(exploded_df, fits), moving="any(moving)")
            if not fits.figures["moving"]:
                break
        else:
            warnings.warn(
                f"Some covariance estimates had not settled after {self._max_steps} steps.",
                stacklevel=2,
            )
        ranked_df = derive(
            fits.rows,
            place=f"row_number() {over(['fit_group'], 'log_determinant, start')}",
        )
        return ranked_df.filter("place = 1").drop("place", "start", "moving")

    def distances(
        self,
        df: DataFrame,
        fits: DataFrame | Lookup,
        join_keys: Sequence[str] = ("fit_group",),
    ) -> DataFrame:
        """Join each row to its fit and add the Mahalanobis ``squared_distance``, which is null if there is no fit."""
        joined_df = join_lookup(df, fits, join_keys, "row_key", "left")
        whitened_exprs = [
            f"(x{i} - m{i}{''.join(f' - l{i}_{j} * z{j}' for j in range(i))}) / l{i}_{i} AS z{i}"
            for i in self._axes
        ]
        sum_of_squares = " + ".join(f"z{i} * z{i}" for i in self._axes)
        return joined_df.selectExpr(
            "*", *whitened_exprs, f"{sum_of_squares} AS squared_distance"
        )

    def _starts(self, df: DataFrame) -> DataFrame:
        """Build two initial estimates with diagonal covariance: from the quartiles, and from the mean and variance."""
        aggregates = {
            f"q{i}": f"percentile(x{i}, array(0.25, 0.5, 0.75))" for i in self._axes
        }
        aggregates |= {f"mean{i}": f"avg(x{i})" for i in self._axes}
        aggregates |= {f"square{i}": f"avg(x{i} * x{i})" for i in self._axes}
        summary_df = derive(
            df.groupBy("fit_group").agg(*aliased_columns(**aggregates)),
            start="explode(array('median', 'mean'))",
        )
        columns = {
            f"m{i}": f"if(start = 'median', q{i}[1], mean{i})" for i in self._axes
        }
        for i, j in self._pairs:
            variance = f"if(start = 'median', pow((q{i}[2] - q{i}[0]) / 1.349, 2), square{i} - mean{i} * mean{i})"
            columns[f"l{i}_{j}"] = (
                f"sqrt({variance} + {self._floors[i] ** 2}D)" if i == j else "0D"
            )
        return summary_df.select(
            *_FIT_KEYS,
            *aliased_columns(
                **columns, log_determinant="double('infinity')", moving="true"
            ),
        )

    def _concentrate(self, df: DataFrame, fits: Lookup) -> DataFrame:
        """Run one concentration step. The last bucket included gets a fractional weight, which also handles ties."""
        moments = {f"m{i}": f"x{i}" for i in self._axes} | {
            f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs
        }
        bucket_expr = f"floor({SHELLS_PER_E_FOLD} * log1p(squared_distance))"
        sums = {name: f"sum({moment})" for name, moment in moments.items()}
        buckets = self.distances(df, fits, _FIT_KEYS).groupBy(
            *_FIT_KEYS, *aliased_columns(shell=bucket_expr)
        )
        buckets = buckets.agg(
            *aliased_columns(
                n="count(*)", before="max(if(moving, log_determinant, NULL))", **sums
            )
        )
        remaining_support = f"ceil({self._support} * sum(n) {over(_FIT_KEYS)}) - (sum(n) {over(_FIT_KEYS, 'shell')} - n)"
        weighted_df = derive(
            buckets, weight=f"greatest(0D, least(1D, double({remaining_support}) / n))"
        )
        means = {name: f"sum(weight * {name}) / sum(weight * n)" for name in moments}
        return self._factorised(
            weighted_df.groupBy(*_FIT_KEYS).agg(
                *aliased_columns(before="max(before)", **means)
            )
        )

    def _factorised(self, moments_df: DataFrame) -> DataFrame:
        """Compute the Cholesky factor of each covariance matrix, with one SQL expression per entry."""
        entries = []
        for i, j in self._pairs:
            covariance = f"{self._widening}D * (s{i}_{j} - m{i} * m{j})"
            residual = covariance + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            entry = (
                f"sqrt({residual} + {self._floors[i] ** 2}D)"
                if i == j
                else f"({residual}) / l{j}_{j}"
            )
            entries.append(f"{entry} AS l{i}_{j}")
        return moments_df.selectExpr(
            *_FIT_KEYS,
            *(f"m{i}" for i in self._axes),
            *entries,
            f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in self._axes)}) AS log_determinant",
            f"coalesce(before - log_determinant > {LOG_DETERMINANT_TOLERANCE}, false) AS moving",
        )
