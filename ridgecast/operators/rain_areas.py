"""Find rain areas on the forecast grid by connected-component labelling.

Wet nodes are first labelled within each patch. Components that touch a patch border are then merged
through their shared border nodes. The globe has about a thousand patches, so the merge handles a
bounded number of border nodes per forecast step, and no area needs iterative shuffles, whatever its shape.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridgecast.functions import derive, aliased_columns
from ridgecast.functions.numeric import as_double, number
from ridgecast.operators import units
from ridgecast.operators.patch_arrays import PatchPoints
from ridgecast.operators.patches import Tiling
from ridgecast.operators.regrid import with_node_indices
from ridgecast.schema import LONGITUDE_NODE_COUNT, NODES_PER_DEGREE, RUN_STEP_KEY
from ridgecast.session import checkpoint, ship_package

WET_THRESHOLD_MM = 1.0

_TILING = Tiling(bits=5, after=1, period=LONGITUDE_NODE_COUNT)
_COMPONENT_SCHEMA = (
    "model string, init_time timestamp_ntz, step int,"
    " first_node bigint, nodes bigint, total_mm double, max_mm double"
)


def label_connected_components(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex with the lowest vertex index in its component, given edges ``src[i]``-``dst[i]``."""
    labels = np.arange(num_vertices)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        edge_labels = labels[src], labels[dst]
        np.minimum.at(labels, np.maximum(*edge_labels), np.minimum(*edge_labels))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


def _find_patch_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the connected components of each patch. Node ids are row-major, starting at the south pole."""
    for batch in batches:
        points = PatchPoints(batch, _TILING.side)
        num_points = len(points.patch)
        neighbours = np.concatenate([points.neighbour(1, 0), points.neighbour(0, 1)])
        edge_indices = np.flatnonzero(neighbours >= 0)
        # Points are sorted from the south-west, so a component's lowest point index is its first node.
        roots, component_ids = np.unique(
            label_connected_components(
                num_points, edge_indices % num_points, neighbours[edge_indices]
            ),
            return_inverse=True,
        )

        iy = (
            points.of_patch("patch_y").astype(np.int64) * _TILING.size
            + points.row
            + 90 * NODES_PER_DEGREE
        )
        ix = (
            points.of_patch("patch_x") * _TILING.size + points.column
        ) % LONGITUDE_NODE_COUNT
        node_ids = iy * LONGITUDE_NODE_COUNT + ix
        is_owned = np.maximum(points.row, points.column) < _TILING.size
        rain_mm = points.values("rain_mm")[is_owned]
        max_rain_mm = np.full(len(roots), -np.inf)
        np.maximum.at(max_rain_mm, component_ids[is_owned], rain_mm)
        border_indices = np.flatnonzero(
            (points.row % _TILING.size == 0) | (points.column % _TILING.size == 0)
        )
        border_indices = border_indices[np.argsort(component_ids[border_indices])]
        offsets = np.searchsorted(
            component_ids[border_indices], np.arange(len(roots) + 1)
        ).astype(np.int32)
        yield points.rows(
            roots,
            [*RUN_STEP_KEY],
            first_node=node_ids[roots],
            nodes=np.bincount(component_ids[is_owned], minlength=len(roots)),
            total_mm=np.bincount(component_ids[is_owned], rain_mm, len(roots)).astype(
                np.float64
            ),
            max_mm=max_rain_mm,
            border_nodes=pa.ListArray.from_arrays(offsets, node_ids[border_indices]),
        )


def _merge_border_components(pieces: pa.Table) -> pa.Table:
    """Relabel the border components of one forecast step with the first node of their merged area."""
    pieces = pieces.sort_by("first_node").combine_chunks()
    node_ids = pc.list_flatten(pieces["border_nodes"]).to_numpy()
    component_ids = pc.list_parent_indices(pieces["border_nodes"]).to_numpy()
    _, first_occurrences, inverse_indices = np.unique(
        node_ids, return_index=True, return_inverse=True
    )
    area_labels = label_connected_components(
        len(pieces), component_ids, component_ids[first_occurrences[inverse_indices]]
    )
    component_stats = pieces.drop_columns(["first_node", "border_nodes"])
    return component_stats.append_column(
        "first_node", pieces["first_node"].take(area_labels)
    )


def find_rain_areas(
    grid: DataFrame, threshold_mm: float = WET_THRESHOLD_MM
) -> DataFrame:
    """Return one row per run, step and 4-connected area of wet nodes, identified by its first node."""
    ship_package(grid.sparkSession)
    wet_nodes = derive(
        grid, rain_mm=units.conversion_expr("apcp", as_double("apcp"))
    ).filter(f"rain_mm >= {number(threshold_mm)}")
    patches = _TILING.sparse(with_node_indices(wet_nodes), RUN_STEP_KEY, ["rain_mm"])
    components = checkpoint(
        patches.mapInArrow(
            _find_patch_components, f"{_COMPONENT_SCHEMA}, border_nodes array<bigint>"
        ).filter("nodes > 0")
    )
    border_components = (
        components.filter("size(border_nodes) > 0")
        .groupBy(*RUN_STEP_KEY)
        .applyInArrow(_merge_border_components, _COMPONENT_SCHEMA)
    )
    interior_components = components.filter("size(border_nodes) = 0").drop(
        "border_nodes"
    )
    by_area = border_components.unionByName(interior_components).groupBy(
        *RUN_STEP_KEY, "first_node"
    )
    return by_area.agg(
        *aliased_columns(
            lat=f"first_node div {LONGITUDE_NODE_COUNT} / {NODES_PER_DEGREE} - 90",
            lon=f"first_node % {LONGITUDE_NODE_COUNT} / {NODES_PER_DEGREE}",
        ),
        *aliased_columns(
            nodes="sum(nodes)",
            mean_mm="sum(total_mm) / sum(nodes)",
            max_mm="max(max_mm)",
        ),
    ).drop("first_node")
