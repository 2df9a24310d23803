"""Queries over the forecast archive: partition slices, point and bounding-box extracts, and top-N cells."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgecast.functions import derive, aliased_columns, over
from ridgecast.functions.times import run_time
from ridgecast.operators.id_ranges import prune_to_cells
from ridgecast.operators.ordered import top_n_per_group
from ridgecast.operators.published import get_latest_records, without_nan
from ridgecast.operators.skew import join_lookup, broadcast_if_small
from ridgecast.operators.spatial import (
    BOX_COLUMNS,
    find_nearest_cells,
    join_points_to_boxes,
)
from ridgecast.schema import DEFAULT_RESOLUTION, PUBLISHED_RUN_KEY, RUN_KEY

DEFAULT_MEASURES = (
    "temperature_2m_c",
    "wind_speed_10m_ms",
    "precipitation_mm_6hr",
    "pressure_msl_hpa",
)
SEVERE_SHEAR_MS = 20
_CELL_TIME_KEY = ("h3_index", "valid_time")


def select_resolution(
    df: DataFrame, measures: Sequence[str], res: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Select the key columns and given measures at one H3 resolution, replacing NaN with null."""
    return without_nan(
        df.filter(f"h3_res = {res}").select(
            *PUBLISHED_RUN_KEY, *_CELL_TIME_KEY, *measures
        )
    )


def filter_shear_above(df: DataFrame, threshold: int) -> DataFrame:
    """Keep rows whose wind shear exceeds ``threshold``.

    The predicate is pushed down to the scan, where NaN compares greater than any number and must be excluded.
    """
    return df.filter(
        f"wind_shear_magnitude_ms > float({threshold}) AND NOT isnan(wind_shear_magnitude_ms)"
    )


def find_cells_in_boxes(
    regions_df: DataFrame, cells_df: DataFrame, res: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Find the cells at ``res`` centred in each region's bounding box, regardless of what the region lists.

    The result is broadcast if small, so that joining a few boxes never shuffles the whole archive.
    """
    centres_df = cells_df.filter(f"h3_res = {res}").select("h3_index", "lat", "lon")
    return broadcast_if_small(
        join_points_to_boxes(centres_df, regions_df.select("region_id", *BOX_COLUMNS))
    )


def select_partitions(
    df: DataFrame,
    model: str,
    res: int,
    start_date: date,
    end_date: date | None = None,
    hour: int | None = None,
    measures: Sequence[str] = DEFAULT_MEASURES[:3],
) -> DataFrame:
    """Select one model and resolution over an inclusive range of run dates, filtering only on partition columns."""
    partition_filter = (F.col("model") == model) & (F.col("run_date") >= start_date)
    if end_date is not None:
        partition_filter &= F.col("run_date") <= end_date
    if hour is not None:
        partition_filter &= F.col("run_hour") == hour
    return select_resolution(df.filter(partition_filter), measures, res).drop("model")


def _join_centres(
    top_df: DataFrame, cells_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    centres_df = cells_df.filter(f"h3_res = {DEFAULT_RESOLUTION}")
    return top_df.join(centres_df, "h3_index", "left").select(
        *PUBLISHED_RUN_KEY, "place", *_CELL_TIME_KEY, "lat", "lon", *measures
    )


def hottest_cells(df: DataFrame, cells_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return each run's hottest cells at its first valid time, filling up to ``limit`` from later times if needed."""
    order_by = "valid_time, temperature_2m_c DESC NULLS LAST, h3_index"
    top_df = top_n_per_group(
        select_resolution(df, DEFAULT_MEASURES), PUBLISHED_RUN_KEY, order_by, limit
    )
    return _join_centres(top_df, cells_df, DEFAULT_MEASURES)


def strongest_shear(
    df: DataFrame,
    cells_df: DataFrame,
    limit: int = 20,
    threshold: int = SEVERE_SHEAR_MS,
) -> DataFrame:
    """Return each run's top ``limit`` rows by wind shear, among those above ``threshold``."""
    measures = ("wind_shear_magnitude_ms", "temp_diff_850hpa_2m_c")
    order_by = "wind_shear_magnitude_ms DESC, h3_index, valid_time"
    top_df = top_n_per_group(
        select_resolution(filter_shear_above(df, threshold), measures),
        PUBLISHED_RUN_KEY,
        order_by,
        limit,
    )
    return _join_centres(top_df, cells_df, measures)


def _join_region_cells(
    df: DataFrame, region_cells_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    joined_df = select_resolution(df, measures).join(region_cells_df, "h3_index")
    return joined_df.select(
        "region_id", *PUBLISHED_RUN_KEY, *_CELL_TIME_KEY, "lat", "lon", *measures
    )


def get_region_rows(
    df: DataFrame, region_cells_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return rows and coordinates for the cells from ``find_cells_in_boxes``, skipping unrelated row groups."""
    return _join_region_cells(
        prune_to_cells(df, region_cells_df), region_cells_df, measures
    )


def _find_latest_region_runs(df: DataFrame, region_cells_df: DataFrame) -> DataFrame:
    """Find the small set of runs that are a model's latest in at least one region, reading only key columns."""
    latest_per_cell_df = (
        select_resolution(df, [])
        .groupBy("h3_index", "model")
        .agg(*aliased_columns(init_time=f"max({run_time()})"))
    )
    by_region = latest_per_cell_df.join(region_cells_df, "h3_index").groupBy(
        "region_id", "model"
    )
    return (
        by_region.agg(*aliased_columns(init_time="max(init_time)"))
        .select(*RUN_KEY)
        .distinct()
    )


def get_latest_region_forecast(
    df: DataFrame, region_cells_df: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the first ``limit`` rows, by valid time and cell, of the latest run for each region and model."""
    keys = ("region_id", "model")
    df = prune_to_cells(df, region_cells_df)
    recent_df = join_lookup(
        derive(df, init_time=run_time()),
        _find_latest_region_runs(df, region_cells_df),
        RUN_KEY,
        "h3_index",
    )
    candidates_df = derive(
        _join_region_cells(recent_df, region_cells_df, DEFAULT_MEASURES),
        init_time=run_time(),
    )
    top_df = top_n_per_group(
        candidates_df, keys, "init_time DESC, valid_time, h3_index", limit
    )
    latest_df = derive(top_df, latest=f"max(init_time) {over(keys)}").filter(
        "init_time = latest"
    )
    return latest_df.select(
        *keys,
        "place",
        "run_date",
        "run_hour",
        *_CELL_TIME_KEY,
        "lat",
        "lon",
        *DEFAULT_MEASURES,
    )


def point_forecast(
    df: DataFrame, regions_df: DataFrame, cells_df: DataFrame, radius_km: float = 30.0
) -> DataFrame:
    """Return the latest values per model and valid time at the cell nearest each region's bounding-box centre."""
    centres_df = regions_df.selectExpr(
        "region_id", "(min_lat + max_lat) / 2 AS lat", "(min_lon + max_lon) / 2 AS lon"
    )
    nearest_df = find_nearest_cells(
        centres_df,
        cells_df.filter(f"h3_res = {DEFAULT_RESOLUTION}"),
        "region_id",
        radius_km,
    )
    nearest_df = broadcast_if_small(nearest_df)
    series_df = select_resolution(
        prune_to_cells(df, nearest_df), DEFAULT_MEASURES
    ).join(nearest_df, "h3_index")
    keys = ("region_id", "model", "valid_time", "h3_index", "distance_km")
    return get_latest_records(
        series_df.select(
            *keys, *aliased_columns(init_time=run_time()), *DEFAULT_MEASURES
        ),
        keys,
    )
