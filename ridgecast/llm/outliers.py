"""Quality filtering: reject documents that are outliers within their language and source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgecast.functions import derive, aliased_columns
from ridgecast.llm.robust_covariance import (
    RobustCovariance,
    chi_square_quantile,
    quantise_feature,
)
from ridgecast.llm.text_statistics import text_statistics
from ridgecast.operators.skew import join_lookup
from ridgecast.session import checkpoint

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Maps each variance-stabilised statistic to its minimum standard deviation, below which differences
# do not indicate quality. Most clean texts have no symbols or repetition at all.
FEATURES = {
    "ln(n_words)": 0.25,
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_lines)": 0.14,
    "sqrt(n_repeat_words / n_words)": 0.14,
}


def _shrink_towards_priors(
    fits: DataFrame, priors: DataFrame, prior_strength: float
) -> DataFrame:
    """Shrink each fit of ``n`` rows towards its ``parent`` fit. A weighted mean of Cholesky factors is a valid factor."""
    param_columns = [
        name
        for name in fits.columns
        if name not in ("fit_group", "parent", "level", "n")
    ]
    priors = priors.select(
        *aliased_columns(
            parent="fit_group", **{f"prior_{name}": name for name in param_columns}
        )
    )
    group_weight = f"pow(n, 2) / (pow(n, 2) + {prior_strength**2}D)"
    shrinkage_exprs = {
        name: f"prior_{name} + {group_weight} * ({name} - prior_{name})"
        for name in param_columns
    }
    return derive(
        join_lookup(fits, priors, ["parent"], "fit_group"), **shrinkage_exprs
    ).select(*fits.columns)


def _fit_hierarchical_covariance(
    training_df: DataFrame, estimator: RobustCovariance, prior_strength: float
) -> DataFrame:
    """Fit the corpus, each ``language`` and each ``origin``, then shrink each fit towards its parent level."""
    hierarchy_expr = "stack(3, 0, 0L, 0L, 1, language, 0L, 2, origin, language) AS (level, fit_group, parent)"
    group_members = training_df.selectExpr("*", hierarchy_expr).drop(
        "origin", "language"
    )
    group_members = checkpoint(group_members.distinct())
    group_sizes = group_members.groupBy("fit_group", "parent", "level").agg(
        *aliased_columns(n="count(*)")
    )
    fits = checkpoint(
        estimator.fit(group_members.drop("level", "parent")).join(
            group_sizes, "fit_group"
        )
    )
    language_fits = _shrink_towards_priors(
        fits.filter("level = 1"), fits.filter("level = 0"), prior_strength
    )
    return _shrink_towards_priors(
        fits.filter("level = 2"), language_fits, prior_strength
    ).drop("parent", "level", "n")


def reject_outliers(
    documents: DataFrame,
    confidence: float = 0.9999,
    support: float = 0.75,
    prior_strength: float = 20,
) -> DataFrame:
    """Flag outliers using ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored.

    Returns ``doc_id``, the counts from ``text_statistics`` and

    * ``base_failed``: fewer than 20 words (including null or empty text), or over 30% repeated words;
    * ``distance``: the Mahalanobis distance of the row's ``FEATURES`` from the robust centre of its
      language and source, fitted on all texts that pass the base rules;
    * ``kept``: the row passes the base rules, and its squared distance is at most the chi-square
      quantile at ``confidence``.

    A null language or source is treated as an ordinary value. Every row appears in the output, but texts are
    deduplicated within each group for fitting, so that duplicates cannot dominate a fit. Every language and source
    is fitted, however small. Because small samples are unreliable, each fit is shrunk towards its language's fit,
    and that towards the corpus fit. The parent's weight is one half at ``prior_strength`` texts and decays with the
    square of the text count.
    """
    stats_df = documents.select(
        "doc_id",
        F.xxhash64(F.to_json(F.struct("lang", "source")), F.lit("origin")).alias(
            "origin"
        ),
        F.xxhash64(F.to_json(F.struct("lang"))).alias("language"),
        F.xxhash64(F.col("text").cast("string")).alias("text_key"),
        F.inline(F.array(text_statistics(F.col("text").cast("string")))),
    )
    count_columns = stats_df.columns[4:]
    base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    stats_df = checkpoint(
        derive(
            stats_df,
            base_failed=base_failed_expr,
            row_key="monotonically_increasing_id()",
        )
    )

    features = {
        f"x{i}": quantise_feature(feature) for i, feature in enumerate(FEATURES)
    }
    valid_df = stats_df.filter("NOT base_failed")
    training_df = valid_df.select(
        "origin", "language", *aliased_columns(row_key="text_key", **features)
    )
    estimator = RobustCovariance(list(FEATURES.values()), support)
    fits = _fit_hierarchical_covariance(training_df, estimator, prior_strength)

    scored_df = estimator.distances(
        derive(valid_df, fit_group="origin", **features), fits
    )
    scored_df = scored_df.select(*stats_df.columns, "squared_distance")
    cutoff = chi_square_quantile(confidence, len(FEATURES))
    return scored_df.unionByName(
        stats_df.filter("base_failed"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        *count_columns,
        "base_failed",
        "sqrt(squared_distance) AS distance",
        f"NOT base_failed AND squared_distance <= {cutoff}D AS kept",
    )
