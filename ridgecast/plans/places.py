"""Query the stored archive and terrain by area, using predicate pushdown to scan only the relevant row groups."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ridgecast.box import Box
from ridgecast.functions import aliased_columns
from ridgecast.operators import cover, id_ranges, regions
from ridgecast.operators.skew import broadcast_if_small
from ridgecast.schema import DEFAULT_RESOLUTION
from ridgecast.session import checkpoint
from ridgecast.sources.archive import Archive
from ridgecast.sources.tables import Tables

# Maximum number of id ranges in a pushdown filter. Above this limit, the closest ranges are merged.
MAX_SPANS = 512


class BoxData(NamedTuple):
    """A bounding box's cell id ``ranges``, and its stored ``forecast`` and ``terrain`` rows with cell centres."""

    ranges: DataFrame
    forecast: DataFrame
    terrain: DataFrame


def _read_terrain(archive: Archive, terrain_path: str) -> DataFrame:
    return Tables(archive.spark, cell_terrain=terrain_path)["cell_terrain"]


def read_box(
    archive: Archive,
    terrain_path: str,
    box: Box,
    resolutions: Sequence[int] = (DEFAULT_RESOLUTION,),
    cells_df: DataFrame | None = None,
    runs_df: DataFrame | None = None,
) -> BoxData:
    """Read the rows for cells whose centre lies in ``box``, skipping row groups outside its id ranges.

    Centres come from ``cells_df`` if given, and are computed otherwise. If ``runs_df`` is given, partitions for
    other dates are pruned without being listed. A box that contains no cells returns no rows.
    """
    region_df = regions.create_single_region(archive.spark, box, resolutions)
    box_cells_df = (
        cover.cover_boxes(region_df)
        if cells_df is None
        else regions.find_region_cells(region_df, cells_df.filter(box.holds_cell()))
    )
    box_cells_df = broadcast_if_small(
        box_cells_df.select("h3_index", "h3_res", "lat", "lon")
    )
    ranges_df = id_ranges.merge_ranges(box_cells_df)
    pushdown_filter = id_ranges.build_pushdown_filter(ranges_df, MAX_SPANS)
    stored_dfs = archive.read(runs_df), _read_terrain(archive, terrain_path)
    return BoxData(
        ranges_df,
        *(
            df.filter(pushdown_filter).join(box_cells_df, ["h3_index", "h3_res"])
            for df in stored_dfs
        ),
    )


def count_rows_per_range(
    region_cells_df: DataFrame, archive: Archive, terrain_path: str
) -> DataFrame:
    """Return each region's cell id ranges with their counts of stored ``forecast_rows`` and ``terrain_rows``."""
    ranges_df = checkpoint(id_ranges.merge_ranges(region_cells_df, ["region_id"]))
    pushdown_filter = id_ranges.build_pushdown_filter(ranges_df)
    stored_df = (
        archive.read()
        .filter(pushdown_filter)
        .selectExpr("h3_index", "true AS is_forecast")
    )
    stored_df = stored_df.union(
        _read_terrain(archive, terrain_path)
        .filter(pushdown_filter)
        .selectExpr("h3_index", "false")
    )
    count_exprs = {
        "forecast_rows": "count_if(is_forecast)",
        "terrain_rows": "count_if(NOT is_forecast)",
    }
    # Pre-aggregate per cell, and deduplicate the ranges so that those shared by regions are joined only once.
    range_key = ["first_index", "last_index"]
    joined_df = id_ranges.join_on_ranges(
        stored_df.groupBy("h3_index").agg(*aliased_columns(**count_exprs)),
        ranges_df.select(*range_key).distinct(),
    )
    totals_df = joined_df.groupBy(*range_key).agg(
        *aliased_columns(**{name: f"sum({name})" for name in count_exprs})
    )
    return (
        ranges_df.join(totals_df, range_key, "left")
        .fillna(0, [*count_exprs])
        .select(*ranges_df.columns, *count_exprs)
    )
