"""Downscale a forecast grid to terrain-corrected measures on H3 cells, for any number of runs at once.

``targets`` has one row per cell with ``h3_index``, ``h3_res``, ``lat``, ``lon``, ``elev``, ``slope``,
``aspect`` and the job's reference elevation ``z_ref``. If it has a ``region_id``, each region is processed
independently. ``grid`` is a DataFrame of ingested grid nodes or a ``regrid.Grid``. It may have any subset of the
source variables, with null for missing values. Only the measures derivable from those variables are computed.

Units and lapse rates are inferred from means over a job's whole area, so the interpolated values are needed
twice. Instead of materializing them, the much smaller grid patches are checkpointed and interpolated twice.
Targets passed as ``Lots`` produce rows partitioned by ``task``, which are never shuffled, regardless of how many
areas need their own means.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from ridgecast.functions import derive, add_optimizer_barrier, aliased_columns, over
from ridgecast.functions.numeric import round_half_away
from ridgecast.functions.times import valid_time
from ridgecast.operators import corrections, regrid, units
from ridgecast.operators.corrections import PhysicsConfig
from ridgecast.operators.derived import with_derived_measures
from ridgecast.operators.lots import Lots, RunBatch
from ridgecast.operators.regrid import Grid
from ridgecast.operators.skew import Lookup, join_lookup
from ridgecast.schema import MEASURES, RUN_KEY, RUN_STEP_KEY, get_measure_columns
from ridgecast.session import checkpoint, checkpoint_with_partitioning

ELEVATION_BAND_M = 500


class DownscaleResult(NamedTuple):
    """A job's output ``rows`` and the ``steps`` they cover per area and run. ``steps`` is cheap to read."""

    rows: DataFrame
    steps: DataFrame


def _get_area_keys(df: DataFrame) -> list[str]:
    return [name for name in ("region_id", "h3_res") if name in df.columns]


def _get_task_keys(df: DataFrame) -> list[str]:
    return ["task"] if "task" in df.columns else []


def _prepare_targets(
    grid: Grid, targets: DataFrame, physics: PhysicsConfig
) -> regrid.Targets:
    return grid.locate(corrections.with_terrain_factors(targets, physics).drop("slope"))


def _materialize_patches(grid: Grid, located_targets: regrid.Targets) -> DataFrame:
    """Checkpoint the grid patches for reuse by both interpolation passes.

    A large set keeps the partitioning that both joins need. A small set is compute-heavy for its size, so it is
    repartitioned for parallelism.
    """
    if located_targets.is_joined_by_patch:
        return checkpoint_with_partitioning(grid.patches(located_targets))
    patches_df = checkpoint(grid.patches(located_targets))
    parallelism = patches_df.sparkSession.sparkContext.defaultParallelism
    is_well_distributed = (
        located_targets.is_crowded
        or patches_df.rdd.getNumPartitions() * 2 >= parallelism
    )
    return (
        patches_df
        if is_well_distributed
        else checkpoint(patches_df.repartition(parallelism))
    )


def _interpolate(
    patches_df: DataFrame,
    located_targets: regrid.Targets,
    physics: PhysicsConfig,
    lots: Lots | None = None,
) -> DataFrame:
    regridded_df = regrid.interpolate_bilinear(
        regrid.join_corners(patches_df, located_targets, lots)
    )
    return corrections.scale_for_terrain(regridded_df, physics)


def _compute_step_stats(
    interpolated_df: DataFrame, physics: PhysicsConfig
) -> DataFrame:
    """Compute run-level means and the lapse rate per area, run and step, repeated for each ``task`` with data."""
    area_keys = _get_area_keys(interpolated_df)
    inferred_vars = units.get_unit_inferred_variables(interpolated_df.columns)
    has_both_temps = {"t", "t2"} <= set(inferred_vars)
    temp_diff = "t - t2" if has_both_temps else "double(NULL)"
    steps_df = interpolated_df.groupBy(
        *_get_task_keys(interpolated_df), *area_keys, *RUN_STEP_KEY
    ).agg(
        *aliased_columns(
            z_ref="max(z_ref)",
            cells=f"count({temp_diff})",
            total_diff=f"sum({temp_diff})",
        ),
        *aliased_columns(
            **{
                f"{agg}_{name}": f"{agg}({name})"
                for name in inferred_vars
                for agg in ("sum", "count")
            }
        ),
    )
    run_window = over([*area_keys, *RUN_KEY])
    mean_exprs = {
        f"mean_{name}": f"try_divide(sum(sum_{name}) {run_window}, sum(count_{name}) {run_window})"
        for name in inferred_vars
    }
    unit_offset = (
        f"{units.conversion_expr('t', '0D')} - {units.conversion_expr('t2', '0D')}"
        if has_both_temps
        else "0D"
    )
    total_exprs = (
        (
            f"sum({name}) {over([*area_keys, *RUN_STEP_KEY])}"
            if _get_task_keys(steps_df)
            else name
        )
        for name in ("total_diff", "cells")
    )
    steps_df = derive(
        derive(steps_df, **mean_exprs),
        mean_diff=f"try_divide({', '.join(total_exprs)})",
    )
    return corrections.with_lapse_rate(
        derive(steps_df, mean_diff_c=f"mean_diff + ({unit_offset})"), physics
    )


def compute_lapse_rates(
    grid: Grid | DataFrame, targets: DataFrame, physics: PhysicsConfig = PhysicsConfig()
) -> DataFrame:
    """Compute each step's lapse rate from the model's temperatures at 850 hPa and 2 m."""
    located_targets = _prepare_targets(grid := regrid.as_grid(grid), targets, physics)
    stats_df = _compute_step_stats(
        _interpolate(grid.patches(located_targets), located_targets, physics), physics
    )
    columns = ("z_ref", "cells", "mean_diff_c", "lapse_rate", "is_default")
    return stats_df.select(*_get_area_keys(targets), *RUN_STEP_KEY, *columns)


def _correct_targets(
    grid: Grid | DataFrame, targets: DataFrame | Lots, physics: PhysicsConfig
) -> DownscaleResult:
    lots, targets = (
        (targets, targets.targets) if isinstance(targets, Lots) else (None, targets)
    )
    located_targets = _prepare_targets(grid := regrid.as_grid(grid), targets, physics)
    return _correct_located_targets(
        grid, located_targets, _get_area_keys(targets), physics, lots
    )


def _correct_located_targets(
    grid: Grid,
    located_targets: regrid.Targets,
    area_keys: list[str],
    physics: PhysicsConfig,
    lots: Lots | None,
) -> DownscaleResult:
    inferred_vars = units.get_unit_inferred_variables(grid.variables)
    keys = [*area_keys, *RUN_STEP_KEY]
    if not inferred_vars:
        df = _interpolate(grid.patches(located_targets), located_targets, physics, lots)
        return DownscaleResult(
            corrections.apply_corrections(units.to_measures(df)),
            df.select(*keys).distinct(),
        )

    df = _interpolate(
        (
            grid.patches(located_targets)
            if lots
            else _materialize_patches(grid, located_targets)
        ),
        located_targets,
        physics,
        lots,
    )
    mean_cols = (f"mean_{name}" for name in inferred_vars)
    stats_df = _compute_step_stats(df, physics).select(
        *_get_task_keys(df), *keys, "lapse_rate", *mean_cols
    )
    if lots:
        stats_df = lots.keep(stats_df)
        df = df.join(stats_df.hint("shuffle_hash"), ["task", *keys])
        steps_df = stats_df.select(*keys).distinct()
    else:
        lookup = Lookup.of(stats_df)
        df = join_lookup(df, lookup, keys, spread_by="h3_index")
        steps_df = lookup.rows.select(*keys)
    return DownscaleResult(
        corrections.apply_corrections(units.to_measures(df)), steps_df
    )


def compute_corrected_measures(
    grid: Grid | DataFrame, targets: DataFrame, physics: PhysicsConfig = PhysicsConfig()
) -> DataFrame:
    """Return the interpolated, unit-converted and corrected measures along with their correction factors."""
    return _correct_targets(grid, targets, physics).rows


def _finalize_measures(df: DataFrame, physics: PhysicsConfig) -> DataFrame:
    df = with_derived_measures(df, physics.height_500hpa)
    keys = (
        *_get_task_keys(df),
        *RUN_KEY,
        *_get_area_keys(df),
        "h3_index",
        f"{valid_time()} AS valid_time",
    )
    return df.selectExpr(*keys, *get_measure_columns(df.columns))


def downscale_with_steps(
    grid: Grid | DataFrame,
    targets: DataFrame | Lots,
    physics: PhysicsConfig = PhysicsConfig(),
) -> DownscaleResult:
    """Return the output of ``downscale`` along with the steps it covers."""
    df, steps_df = _correct_targets(grid, targets, physics)
    return DownscaleResult(_finalize_measures(df, physics), steps_df)


def downscale(
    grid: Grid | DataFrame,
    targets: DataFrame | Lots,
    physics: PhysicsConfig = PhysicsConfig(),
) -> DataFrame:
    """Compute all corrected and derived measures, unrounded, per run, cell and valid time."""
    return downscale_with_steps(grid, targets, physics).rows


def downscale_in_batches(
    grid: Grid,
    lots: Lots,
    batches: Iterable[RunBatch],
    physics: PhysicsConfig = PhysicsConfig(),
) -> Iterator[DataFrame]:
    """Yield the output of ``downscale`` for each batch of runs, locating the targets on the grid only once.

    Each DataFrame is valid only until the next is requested, which releases the checkpoints in ``lots.scratch``.
    """
    located_targets = _prepare_targets(grid, lots.targets, physics)
    area_keys = _get_area_keys(lots.targets)
    for batch in batches:
        with lots.scratch:
            yield _finalize_measures(
                _correct_located_targets(
                    *grid.only(batch.runs, located_targets), area_keys, physics, lots
                ).rows,
                physics,
            )


def with_run_partition_columns(df: DataFrame) -> DataFrame:
    """Replace ``init_time`` with the ``run_date`` and ``run_hour`` partition columns."""
    return derive(df, run_date="date(init_time)", run_hour="hour(init_time)").drop(
        "init_time"
    )


def to_published_schema(downscaled_df: DataFrame) -> DataFrame:
    """Round the measures, cast them to float for storage, and replace ``init_time`` with the run partition columns."""
    rounded_exprs = {
        name: f"float({round_half_away(name, MEASURES[name].places)})"
        for name in get_measure_columns(downscaled_df.columns)
    }
    return with_run_partition_columns(
        derive(
            add_optimizer_barrier(
                downscaled_df, "valid_time", in_place="task" in downscaled_df.columns
            ),
            **rounded_exprs,
        )
    )


def correction_impact(df: DataFrame) -> DataFrame:
    """Average each correction's effect per run and elevation band, given ``compute_corrected_measures`` output."""
    factor_cols = ("wind_factor", "humidity_factor", "rain_factor")
    df = derive(
        df,
        band_m=f"int(floor(elev / {ELEVATION_BAND_M}) * {ELEVATION_BAND_M})",
        shift="temperature_2m_c - uncorrected_c",
    )
    return df.groupBy(*RUN_KEY, "band_m").agg(
        *aliased_columns(
            n_rows="count(*)",
            cells="count(DISTINCT h3_index)",
            mean_temp_shift_c="avg(shift)",
        ),
        *aliased_columns(**{f"mean_{name}": f"avg({name})" for name in factor_cols}),
    )
