"""Mosaic elevation tiles with different providers and post spacings onto a common lattice."""

from pyspark.sql import DataFrame

from ridgecast.functions import derive, aliased_columns
from ridgecast.functions.numeric import lerp, nan_to_null, number
from ridgecast.operators.regions import get_raster_boxes
from ridgecast.operators.skew import broadcast_if_small
from ridgecast.operators.spatial import (
    BOX_COLUMNS,
    join_footprints_to_boxes,
    join_points_to_boxes,
)
from ridgecast.session import get_task_count

POINTS_PER_DEGREE = 50
PREFERRED_PROVIDER = "primary"
HAS_VALID_SIZE = "(size(posts) <=> bigint(ny) * nx)"

# Tolerance within which a position is treated as lying on an edge or a line of elevation posts.
_EPSILON = 1e-9


def join_region_tiles(regions_df: DataFrame, tiles_df: DataFrame) -> DataFrame:
    """Return the tiles that intersect each region's padded bounding box, including malformed tiles."""
    footprints_df = tiles_df.selectExpr(
        "tile_id", "provider", f"{HAS_VALID_SIZE} AS is_sound", *BOX_COLUMNS
    )
    overlaps_df = join_footprints_to_boxes(footprints_df, get_raster_boxes(regions_df))
    return overlaps_df.select("region_id", "tile_id", "provider", "is_sound")


def select_required_tiles(regions_df: DataFrame, tiles_df: DataFrame) -> DataFrame:
    """Select the tiles that can contribute a point to at least one region's raster."""
    overlaps_df = join_footprints_to_boxes(
        tiles_df.select("tile_id", *BOX_COLUMNS),
        get_raster_boxes(regions_df, 2 * _EPSILON),
    )
    return tiles_df.join(
        broadcast_if_small(overlaps_df.select("tile_id").distinct()),
        "tile_id",
        "left_semi",
    )


def _resample(tiles_df: DataFrame, points_per_degree: float) -> DataFrame:
    """Bilinearly interpolate each tile at every lattice point in its footprint."""

    def explode_indices(min_col: str, max_col: str) -> str:
        first = f"int(ceil({min_col} - {_EPSILON}))"
        last = f"int(floor({max_col} + {_EPSILON}))"
        return f"explode(if({first} <= {last}, sequence({first}, {last}), array()))"

    # Scale to lattice units, where whole-number arithmetic determines exactly whether a point is on a line of posts.
    df = derive(
        tiles_df,
        **{edge: f"{edge} * {number(points_per_degree)}" for edge in BOX_COLUMNS},
    )
    df = derive(df, iy=explode_indices("min_lat", "max_lat"))
    df = derive(df, ix=explode_indices("min_lon", "max_lon"))
    df = derive(
        df,
        down="try_divide((max_lat - iy) * (ny - 1), max_lat - min_lat)",
        along="try_divide((ix - min_lon) * (nx - 1), max_lon - min_lon)",
    )
    df = derive(
        df,
        line=f"least(int(down + {_EPSILON}), ny - 2)",
        post=f"least(int(along + {_EPSILON}), nx - 2)",
    )

    def interpolate_row(west_index: str) -> str:
        west, east = (
            f"double(get(posts, {west_index} + {offset}))" for offset in (0, 1)
        )
        return lerp(west, east, "along - post")

    df = derive(
        df,
        upper=interpolate_row("line * nx + post"),
        lower=interpolate_row("(line + 1) * nx + post"),
    )
    return derive(df, elev=nan_to_null(lerp("upper", "lower", "down - line")))


def build_mosaic(
    tiles_df: DataFrame, points_per_degree: float = POINTS_PER_DEGREE
) -> DataFrame:
    """Return one row per lattice point covered by a valid tile, with its elevation and source tile.

    Where tiles overlap, use the preferred provider and then the lowest tile id, skipping tiles with no data there.
    """
    valid_tiles_df = derive(
        tiles_df.filter(HAS_VALID_SIZE),
        is_preferred=f"provider = '{PREFERRED_PROVIDER}'",
    )
    # Each tile explodes into hundreds of rows, so even a single file of tiles is worth repartitioning.
    resampled_df = _resample(
        valid_tiles_df.repartition(get_task_count(tiles_df), "tile_id"),
        points_per_degree,
    )
    resampled_df = derive(resampled_df, any_id="if(elev IS NULL, NULL, tile_id)")
    by_point = derive(
        resampled_df, preferred_id="if(is_preferred, any_id, NULL)"
    ).groupBy("iy", "ix")
    return by_point.agg(
        *aliased_columns(
            elev="coalesce(min_by(elev, preferred_id), min_by(elev, any_id))",
            tile_id="coalesce(min(preferred_id), min(any_id))",
        )
    )


def build_region_pixels(
    regions_df: DataFrame,
    tiles_df: DataFrame,
    points_per_degree: float = POINTS_PER_DEGREE,
) -> DataFrame:
    """Build each region's raster from the mosaic points inside its padded bounding box."""
    points_df = build_mosaic(
        select_required_tiles(regions_df, tiles_df), points_per_degree
    )
    points_df = derive(
        points_df,
        lat=f"iy / {number(points_per_degree)}",
        lon=f"ix / {number(points_per_degree)}",
    )
    return join_points_to_boxes(
        points_df, get_raster_boxes(regions_df, _EPSILON)
    ).select("region_id", "iy", "ix", "elev")
