"""Operators for published data: null handling, legacy schema migration and per-model measure layouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridgecast.functions import derive, add_optimizer_barrier, aliased_columns
from ridgecast.functions.numeric import as_double, nan_to_null, round_half_away
from ridgecast.operators.cells import with_parsed_ids
from ridgecast.operators.ordered import top_n_per_group
from ridgecast.operators.skew import join_lookup
from ridgecast.schema import (
    MEASURES,
    PARTITION_COLUMNS,
    ROW_KEY,
    get_measure_columns,
    get_computable_measures,
)

# Maps a model to the measure columns in its files. Models that have every measure need no entry.
Layouts = dict[str, tuple[str, ...]]


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every measure column."""
    return derive(
        df, **{name: nan_to_null(name) for name in get_measure_columns(df.columns)}
    )


def get_registered_layouts(models: DataFrame) -> Layouts:
    """Derive layouts from the registry's skipped variables. Only registry rows are collected to the driver."""
    skip_var_rows = (
        models.filter("size(skip_vars) > 0").select("model", "skip_vars").collect()
    )
    return {
        model: get_computable_measures(skip_vars) for model, skip_vars in skip_var_rows
    }


def infer_layouts(df: DataFrame) -> Layouts:
    """Return the measures that have at least one value for each model. Collects one row per model."""
    measures = get_measure_columns(df.columns)
    counts = df.groupBy("model").agg(
        *aliased_columns(**{name: f"count({nan_to_null(name)})" for name in measures})
    )
    return {
        row["model"]: tuple(name for name in measures if row[name])
        for row in counts.collect()
    }


def get_invalid_legacy_rows(legacy_df: DataFrame) -> DataFrame:
    """Return the legacy rows whose ``h3_index`` string is not a valid cell id, unchanged."""
    return (
        with_parsed_ids(legacy_df, "h3_index")
        .filter("parsed_id IS NULL")
        .drop("parsed_id")
    )


def upgrade_legacy(legacy_df: DataFrame) -> DataFrame:
    """Migrate legacy rows to the current schema: parse ids, round measures, drop geometry and deduplicate."""
    rounded_measures = {
        name: f"float({round_half_away(as_double(name), MEASURES[name].places)})"
        for name in get_measure_columns(legacy_df.columns)
    }
    valid_df = with_parsed_ids(legacy_df, "h3_index").filter("parsed_id IS NOT NULL")
    return (
        derive(
            add_optimizer_barrier(valid_df, "parsed_id"),
            h3_index="parsed_id",
            **rounded_measures,
        )
        .select(*ROW_KEY, *rounded_measures)
        .distinct()
    )


def merge_current_and_legacy(current_df: DataFrame, legacy_df: DataFrame) -> DataFrame:
    """Union the current rows with upgraded legacy rows from the partitions that have no current data."""
    current_partitions = current_df.select(*PARTITION_COLUMNS).distinct()
    upgraded_df = derive(
        upgrade_legacy(
            join_lookup(
                legacy_df,
                current_partitions,
                PARTITION_COLUMNS,
                "h3_index",
                "left_anti",
            )
        ),
        origin="'legacy'",
    )
    return derive(without_nan(current_df), origin="'current'").unionByName(
        upgraded_df, allowMissingColumns=True
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], *tie_breakers: str
) -> DataFrame:
    """Return the row with the latest ``init_time`` for each key. Its nulls are not filled from other rows.

    ``tie_breakers`` are sort expressions for rows with the same ``init_time``.
    """
    return top_n_per_group(
        df, keys, ", ".join(["init_time DESC", *tie_breakers]), 1
    ).drop("place")
