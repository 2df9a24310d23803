"""Iteratively fill voids (missing pixels) in elevation rasters, working inwards from their boundaries."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgecast.functions import derive
from ridgecast.functions.numeric import as_double
from ridgecast.operators.patch_arrays import PatchPoints
from ridgecast.operators.patches import Tiling
from ridgecast.operators.skew import broadcast_if_small
from ridgecast.session import checkpoint, ship_package

_PIXEL_KEY = ("region_id", "iy", "ix")
_NEIGHBOUR_OFFSETS = ((1, 0), (-1, 0), (0, 1), (0, -1))
_FILLED_SCHEMA = "region_id bigint, iy int, ix int, elev double, fill_round int"


def _fill_patches(
    tiling: Tiling, rounds_done: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one fill round per pixel of halo width, and yield each patch's void pixels, excluding its halo."""
    for batch in batches:
        points = PatchPoints(batch, tiling.side)
        # Append a NaN sentinel that all missing neighbours index into.
        elev = np.append(points.values("elev"), np.nan)
        void_idx = np.flatnonzero(np.isnan(elev[:-1]))
        neighbour_idx = np.stack(
            [points.neighbour(*offset) for offset in _NEIGHBOUR_OFFSETS], axis=1
        )
        fill_rounds = np.zeros(len(elev), np.int32)
        candidate_idx = void_idx
        for round_num in range(rounds_done + 1, rounds_done + tiling.before + 1):
            frontier_idx = candidate_idx[
                ~np.isnan(elev[neighbour_idx[candidate_idx]]).all(axis=1)
            ]
            elev[frontier_idx], fill_rounds[frontier_idx] = (
                np.nanmean(elev[neighbour_idx[frontier_idx]], axis=1),
                round_num,
            )
            adjacent_idx = np.unique(neighbour_idx[frontier_idx])
            candidate_idx = adjacent_idx[
                (adjacent_idx >= 0) & np.isnan(elev[adjacent_idx])
            ]

        row = points.row[void_idx] - tiling.before
        column = points.column[void_idx] - tiling.before
        is_interior = (np.minimum(row, column) >= 0) & (
            np.maximum(row, column) < tiling.size
        )
        interior_idx = void_idx[is_interior]
        yield points.rows(
            interior_idx,
            ["region_id"],
            iy=points.of_patch("patch_y")[interior_idx] * tiling.size
            + row[is_interior],
            ix=points.of_patch("patch_x")[interior_idx] * tiling.size
            + column[is_interior],
            elev=pa.array(elev[interior_idx], mask=fill_rounds[interior_idx] == 0),
            fill_round=pa.array(
                fill_rounds[interior_idx], mask=fill_rounds[interior_idx] == 0
            ),
        )


def fill_voids(pixels_df: DataFrame, rounds_per_pass: int = 32) -> DataFrame:
    """Return every pixel with its elevation and the ``fill_round`` that filled it (0 if already known).

    Each round fills a void with the mean of its non-null neighbours. Unreachable voids stay null.
    Values propagate one pixel per round, so a patch with an n-pixel halo can compute n rounds
    exactly without a shuffle. Only unfilled voids and the fill frontier carry over to the next pass.
    """
    ship_package(pixels_df.sparkSession)
    tiling = Tiling(
        (4 * rounds_per_pass - 1).bit_length(),
        before=rounds_per_pass,
        after=rounds_per_pass,
    )
    pixels_df = pixels_df.selectExpr(*_PIXEL_KEY, f"{as_double('elev')} AS elev")
    known_df = pixels_df.filter("elev IS NOT NULL")
    voids_df = pixels_df.filter("elev IS NULL")
    neighbours_sql = ", ".join(f"iy + {dy}, ix + {dx}" for dy, dx in _NEIGHBOUR_OFFSETS)
    void_neighbours_df = voids_df.selectExpr(
        "region_id", f"stack({len(_NEIGHBOUR_OFFSETS)}, {neighbours_sql}) AS (iy, ix)"
    ).distinct()

    completed_dfs = [derive(known_df.dropDuplicates([*_PIXEL_KEY]), fill_round="0")]
    active_df = voids_df.unionByName(
        known_df.join(
            broadcast_if_small(void_neighbours_df), [*_PIXEL_KEY], "left_semi"
        )
    )
    for rounds_done in count(step=rounds_per_pass):
        patches_df = tiling.sparse(active_df, ["region_id"], ["elev"])
        pass_df = checkpoint(
            patches_df.mapInArrow(
                partial(_fill_patches, tiling, rounds_done), _FILLED_SCHEMA
            )
        )
        is_frontier = f"fill_round = {rounds_done + rounds_per_pass}"
        if not pass_df.selectExpr(
            f"bool_or({is_frontier}) AND bool_or(fill_round IS NULL)"
        ).first()[0]:
            return reduce(DataFrame.unionByName, completed_dfs, pass_df)
        completed_dfs.append(pass_df.filter("fill_round IS NOT NULL"))
        active_df = pass_df.filter(f"{is_frontier} OR fill_round IS NULL")
