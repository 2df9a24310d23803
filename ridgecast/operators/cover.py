"""Compute the exact H3 cover of requested bounding boxes without a precomputed cell table."""

from pyspark.sql import DataFrame

from ridgecast.functions import cell_geometry, cell_ids, derive
from ridgecast.functions.angles import angle_between
from ridgecast.functions.numeric import number
from ridgecast.operators import cells, regions
from ridgecast.operators.spatial import IS_INSIDE, IS_REVERSED
from ridgecast.session import ship_package, get_task_count

_LEVELS_PER_ITERATION = 2


def with_centres(df: DataFrame) -> DataFrame:
    """Set ``lat`` and ``lon`` to the exact centre of each ``h3_index``."""
    ship_package(df.sparkSession)
    centres_df = df.withColumn("centre", cell_geometry.centre("h3_index"))
    return derive(centres_df, lat="centre.lat", lon="centre.lon").drop("centre")


def with_areas(df: DataFrame) -> DataFrame:
    """Add the ``area_km2`` of each ``h3_index``."""
    ship_package(df.sparkSession)
    return df.withColumn("area_km2", cell_geometry.area_km2("h3_index"))


def _filter_box_candidates(candidates: DataFrame) -> DataFrame:
    """Keep cells at the ``wanted`` resolution that are inside their box, and coarser cells whose descendants may be."""
    search_radius = f"{number(cell_geometry.BASE_CELL_REACH_DEG)} / pow(7, h3_res / 2)"
    candidates = derive(with_centres(candidates), reach=search_radius)
    lon_margin = "degrees(asin(sin(radians(reach)) / cos(radians(lat))))"
    lon_offset = angle_between("lon", "(min_lon + max_lon) / 2")
    is_near_box = (
        "lat BETWEEN min_lat - reach AND max_lat + reach"
        f" AND (abs(lat) + reach >= 90 OR {lon_offset} <= (max_lon - min_lon) / 2 + {lon_margin})"
    )
    return candidates.filter(f"if(h3_res = wanted, {IS_INSIDE}, {is_near_box})").drop(
        "reach"
    )


def cover_boxes(requested_regions: DataFrame) -> DataFrame:
    """Return every cell whose exact centre lies in a region's box, at each resolution the region lists.

    The search descends from the base cells and expands only those near the box, so the cost scales with
    the output size. Candidates are repartitioned before each step so that a large box does not cause skew.
    """
    boxes = regions.get_level_boxes(requested_regions).withColumnRenamed(
        "h3_res", "wanted"
    )
    boxes = boxes.filter(
        f"NOT {IS_REVERSED} AND wanted BETWEEN 0 AND {cell_ids.FINEST_RESOLUTION}"
    )
    max_res = boxes.selectExpr("max(wanted)").first()[0] or 0
    candidates = derive(boxes, base=f"explode(sequence(0, {cell_ids.BASE_CELLS - 1}))")
    candidates = _filter_box_candidates(
        derive(candidates, h3_index=cell_ids.from_base_cell("base"), h3_res="0")
    )
    for remaining_levels in reversed(range(0, max_res, _LEVELS_PER_ITERATION)):
        repartitioned = candidates.drop("base", "lat", "lon").repartition(
            get_task_count(requested_regions), "region_id", "h3_index"
        )
        next_res = f"greatest(wanted - {remaining_levels}, 0)"
        candidates = _filter_box_candidates(
            cells.expand_to_resolution(repartitioned, next_res, _LEVELS_PER_ITERATION)
        )
    return candidates.select("region_id", "h3_index", "h3_res", "lat", "lon")
