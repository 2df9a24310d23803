"""Clean, clip and profile the ingested forecast grid."""

from pyspark.sql import DataFrame

from ridgecast.box import Box
from ridgecast.functions import derive, aliased_columns, stack
from ridgecast.functions.numeric import nan_to_null
from ridgecast.schema import GRID_KEY, MAX_STEP, RUN_KEY, get_variable_columns

# Padding around a bounding box, in degrees, so that cells at its edge have grid nodes on every side.
CLIP_PADDING = 2.0


def without_nan(grid_df: DataFrame) -> DataFrame:
    """Replace NaN with null in every source variable."""
    return derive(
        grid_df,
        **{name: nan_to_null(name) for name in get_variable_columns(grid_df.columns)},
    )


def deduplicate_nodes(grid_df: DataFrame) -> DataFrame:
    """Deduplicate by run, step and node. Rows that share this key are assumed to be identical."""
    return grid_df.dropDuplicates([*GRID_KEY])


def filter_to_horizon(grid_df: DataFrame, max_step: int = MAX_STEP) -> DataFrame:
    """Keep the steps within the published forecast horizon."""
    return grid_df.filter(f"step BETWEEN 0 AND {max_step}")


def clip(grid_df: DataFrame, box: Box, max_step: int = MAX_STEP) -> DataFrame:
    """Clip the grid to the forecast horizon and the padded bounding box."""
    return filter_to_horizon(grid_df, max_step).filter(box.holds_node(CLIP_PADDING))


def is_skipped(variable_expr: str) -> str:
    """Build a SQL predicate for whether ``skip_vars`` contains ``variable_expr``; false for an unregistered model."""
    return f"coalesce(array_contains(skip_vars, {variable_expr}), false)"


def mask_invalid_values(grid_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Null out NaN values and the variables that a row's model lacks or reports incorrectly (``skip_vars``)."""
    variables = get_variable_columns(grid_df.columns)
    skip_flags = {f"skips_{name}": is_skipped(f"'{name}'") for name in variables}
    flagged_df = grid_df.join(
        models_df.select("model", *aliased_columns(**skip_flags)), "model", "left"
    )
    masked_exprs = {
        name: f"if(skips_{name}, NULL, {nan_to_null(name)})" for name in variables
    }
    return derive(flagged_df, **masked_exprs).drop(*skip_flags)


def profile_runs(grid_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return one row per run and variable with the extent, duplicate count, missing count and summary statistics."""
    variables = get_variable_columns(grid_df.columns)
    bounds = {
        f"{agg}_{axis}": f"{agg}({axis})"
        for axis in ("lat", "lon")
        for agg in ("min", "max")
    }
    agg_funcs = ("count", "min", "max", "avg")
    stat_exprs = {
        f"{agg}_{name}": f"{agg}(double({name}))"
        for name in variables
        for agg in agg_funcs
    }
    run_stats = deduplicate_nodes(without_nan(grid_df)).groupBy(*RUN_KEY)
    run_stats = run_stats.agg(
        *aliased_columns(n_rows="count(*)", **bounds, **stat_exprs)
    )
    raw_counts_df = grid_df.groupBy(*RUN_KEY).agg(
        *aliased_columns(
            arrived="count(*)",
            steps="count(DISTINCT step)",
            nodes="count(DISTINCT lat, lon)",
        )
    )
    unpivot_expr = stack(
        {
            name: [
                f"n_rows - count_{name}",
                f"min_{name}",
                f"max_{name}",
                f"avg_{name}",
            ]
            for name in variables
        },
        "var_name",
        "missing",
        "min_value",
        "max_value",
        "mean_value",
    )
    profile_df = run_stats.join(raw_counts_df, [*RUN_KEY]).selectExpr(
        *RUN_KEY,
        "n_rows",
        "arrived - n_rows AS repeats",
        "steps",
        "nodes",
        *bounds,
        unpivot_expr,
    )
    return profile_df.join(models_df, "model", "left").select(
        *RUN_KEY,
        *("var_name", "n_rows", "repeats", "steps", "nodes", *bounds),
        *("missing", "min_value", "max_value", "mean_value"),
        *aliased_columns(is_skipped=is_skipped("var_name")),
    )
