"""Range joins on latitude and longitude, implemented as equi-joins on spatial buckets."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridgecast.functions import derive, over
from ridgecast.functions.angles import EARTH_RADIUS_KM, great_circle_km
from ridgecast.functions.numeric import clamp, number

BOX_COLUMNS = ("min_lat", "max_lat", "min_lon", "max_lon")
IS_REVERSED = "(min_lat > max_lat OR min_lon > max_lon)"
IS_INSIDE = "(lat BETWEEN min_lat AND max_lat AND lon BETWEEN min_lon AND max_lon)"

# Bucket sizes in degrees. A box uses the smallest size that is at least a quarter of its span, or else the largest.
_BUCKET_SIZES = (1 / 32, 1 / 2, 8.0)
_BUCKET_KEY = ("bucket_y", "bucket_x", "bucket_size")
_ONE_MILLIMETRE_KM = 1e-6


def _bucket_expr(degrees: str, limit: int) -> str:
    return f"int(floor({clamp(degrees, -limit, limit)} / bucket_size))"


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join each point (``lat``, ``lon``) to every bounding box that contains it, boundaries included.

    Each box is exploded to the buckets it intersects, at a bucket size suited to its extent, and each point to
    one bucket per size in use. Each pair therefore matches exactly once, small boxes are compared only with
    nearby points, and large boxes are distributed over many join keys. The box's bound columns are dropped.
    """
    span = "greatest(max_lat - min_lat, max_lon - min_lon)"
    when_clauses = " ".join(
        f"WHEN {span} <= {number(4 * size)} THEN {number(size)}"
        for size in _BUCKET_SIZES[:-1]
    )
    boxes = boxes.filter(f"NOT {IS_REVERSED}")
    boxes = derive(
        boxes, bucket_size=f"CASE {when_clauses} ELSE {number(_BUCKET_SIZES[-1])} END"
    )
    used_sizes = (
        boxes.selectExpr("sort_array(collect_set(bucket_size))").first()[0]
        or _BUCKET_SIZES[:1]
    )
    boxes = derive(
        boxes,
        bucket_y=f"explode(sequence({_bucket_expr('min_lat', 90)}, {_bucket_expr('max_lat', 90)}))",
    )
    boxes = derive(
        boxes,
        bucket_x=f"explode(sequence({_bucket_expr('min_lon', 180)}, {_bucket_expr('max_lon', 180)}))",
    )
    points = derive(
        points, bucket_size=f"explode(array({', '.join(map(number, used_sizes))}))"
    )
    points = derive(
        points, bucket_y=_bucket_expr("lat", 90), bucket_x=_bucket_expr("lon", 180)
    )
    return (
        points.join(boxes, [*_BUCKET_KEY, *also_on])
        .filter(IS_INSIDE)
        .drop(*_BUCKET_KEY, *BOX_COLUMNS)
    )


def join_footprints_to_boxes(footprints: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each small footprint to every bounding box it intersects, even if they only touch at a corner.

    A footprint can intersect a box only if its north-east corner lies in the box padded by the largest
    footprint span, which reduces this to ``join_points_to_boxes``. The bound columns of both sides are dropped.
    """
    max_span = footprints.selectExpr(
        "max(greatest(max_lat - min_lat, max_lon - min_lon))"
    ).first()[0]
    padding = number(1.001 * max(max_span or 0.0, 0.0))
    corners = footprints.withColumnsRenamed(
        dict(zip(BOX_COLUMNS, ("foot_south", "lat", "foot_west", "lon")))
    )
    padded_boxes = derive(
        boxes.filter(f"NOT {IS_REVERSED}"),
        box_north="max_lat",
        box_east="max_lon",
        max_lat=f"max_lat + {padding}",
        max_lon=f"max_lon + {padding}",
    )
    pairs = join_points_to_boxes(corners, padded_boxes).filter(
        "foot_south <= box_north AND foot_west <= box_east"
    )
    return pairs.drop("lat", "lon", "foot_south", "foot_west", "box_north", "box_east")


def _build_search_boxes(locations: DataFrame, radius_km: float) -> DataFrame:
    """Build bounding boxes for each search circle: two across the antimeridian, one over all longitudes at a pole."""
    radius_deg = number(1.001 * math.degrees(radius_km / EARTH_RADIUS_KM))
    max_lon_delta = (
        f"degrees(asin(sin(radians({radius_deg})) / cos(radians(place_lat))))"
    )
    locations = derive(
        locations,
        half_width=f"if(abs(place_lat) + {radius_deg} < 90, {max_lon_delta}, NULL)",
    )
    locations = derive(
        locations, lap="explode(if(half_width IS NULL, array(0), array(-360, 0, 360)))"
    )
    boxes = derive(
        locations,
        min_lat=f"place_lat - {radius_deg}",
        max_lat=f"place_lat + {radius_deg}",
        min_lon="greatest(place_lon + lap - half_width, -180D)",
        max_lon="least(place_lon + lap + half_width, 180D)",
    )
    return boxes.drop("half_width", "lap")


def find_nearest_cells(
    locations: DataFrame, cells: DataFrame, key: str, radius_km: float
) -> DataFrame:
    """Find the nearest cell within ``radius_km`` of each location (``key``, ``lat``, ``lon``), if there is one.

    Distances within a millimetre of the minimum count as ties, which are broken by lowest ``h3_index``. Each
    window partition contains only the cells within one location's search radius.
    """
    locations = locations.selectExpr(key, "lat AS place_lat", "lon AS place_lon")
    distance = great_circle_km("place_lat", "place_lon", "lat", "lon")
    candidates = join_points_to_boxes(
        cells.select("h3_index", "lat", "lon"),
        _build_search_boxes(locations, radius_km),
    )
    candidates = candidates.selectExpr(key, "h3_index", f"{distance} AS distance_km")
    candidates = derive(
        candidates.filter(f"distance_km <= {number(radius_km)}"),
        least_km=f"min(distance_km) {over([key])}",
    )
    nearest = candidates.filter(
        f"distance_km <= least_km + {number(_ONE_MILLIMETRE_KM)}"
    )
    ranked = derive(nearest, place=f"row_number() {over([key], 'h3_index')}")
    return ranked.filter("place = 1").select(key, "h3_index", "distance_km")
