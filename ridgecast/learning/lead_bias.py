"""Correct each model's lead-time-dependent bias in 2 m temperature."""

from pyspark.sql import DataFrame

from ridgecast.functions import derive, aliased_columns
from ridgecast.functions.numeric import finite_or_null
from ridgecast.operators.verification import with_analysis
from ridgecast.schema import DEFAULT_RESOLUTION

# Ridge penalty, as a pseudo-count of pairs: a model with far fewer pairs than this gets almost no correction.
_PRIOR_PAIRS = 100


def build_temperature_pairs(df: DataFrame, res: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Return each forecast temperature as ``forecast_c``, with ``analysis_c`` where an analysis is available."""
    pairs_df = with_analysis(
        df.filter(f"h3_res = {res}"), ["temperature_2m_c"], how="left"
    )
    renames = {
        "temperature_2m_c": "forecast_c",
        "analysis_temperature_2m_c": "analysis_c",
    }
    return pairs_df.withColumnsRenamed(renames).filter("forecast_c IS NOT NULL")


def fit(pairs_df: DataFrame) -> DataFrame:
    """Fit ``offset_c`` and ``drift_c_per_day`` per model by regressing analysis minus forecast on lead time.

    Uses closed-form ridge regression computed from five sums. The coefficients shrink towards zero, so the
    correction cannot do worse than the raw forecast on the training pairs.
    """
    errors_df = derive(
        pairs_df,
        error=finite_or_null("double(analysis_c) - forecast_c"),
        days="lead_hours / 24",
    )
    sums = errors_df.filter("error IS NOT NULL").groupBy("model")
    sums = sums.agg(
        *aliased_columns(
            pairs="count(*)", ones=f"count(*) + {_PRIOR_PAIRS}", days="sum(days)"
        ),
        *aliased_columns(
            squares=f"sum(days * days) + {_PRIOR_PAIRS}",
            errors="sum(error)",
            products="sum(days * error)",
        ),
    )
    determinant = "(ones * squares - days * days)"
    return sums.select(
        "model",
        "pairs",
        *aliased_columns(
            offset_c=f"(squares * errors - days * products) / {determinant}"
        ),
        *aliased_columns(
            drift_c_per_day=f"(ones * products - days * errors) / {determinant}"
        ),
    )


def apply_bias_correction(pairs_df: DataFrame, biases_df: DataFrame) -> DataFrame:
    """Add ``corrected_c``. Models without a fitted bias keep their raw forecast."""
    correction = "coalesce(offset_c + drift_c_per_day * lead_hours / 24, 0D)"
    return pairs_df.join(biases_df, "model", "left").selectExpr(
        *pairs_df.columns, f"forecast_c + {correction} AS corrected_c"
    )


def scores(corrected_df: DataFrame) -> DataFrame:
    """Compute each model's mean squared error before and after the correction."""
    errors = {
        "mse_before": "double(forecast_c) - analysis_c",
        "mse_after": "corrected_c - analysis_c",
    }
    by_model = corrected_df.filter("analysis_c IS NOT NULL").groupBy("model")
    return by_model.agg(
        *aliased_columns(
            pairs="count(*)",
            **{name: f"avg(pow({error}, 2))" for name, error in errors.items()},
        )
    )
