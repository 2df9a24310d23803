"""Assemble forecast grid patches from slices, to avoid shuffling or collecting individual nodes.

A slice holds a subset of one patch's ``slots`` and one array of values per variable, in the same order. Slices are
extracted from source file arrays or packed from landed rows. A patch is the concatenation of its slices, with a
``places`` index that maps each slot to its array position.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgecast.functions import derive, aliased_columns
from ridgecast.functions.numeric import nan_to_null
from ridgecast.operators.patches import Tiling
from ridgecast.schema import NODES_PER_DEGREE, RUN_STEP_KEY, get_variable_columns
from ridgecast.session import ship_package, get_task_count

PLACE_BITS = 7
# Number of nodes a task buffers before packing them (about 10 MB).
_POOL_NODES = 1 << 17


def _pack_record_batch(nodes: pa.RecordBatch, keys: list[str]) -> pa.RecordBatch:
    indexed = pa.table(nodes.select(keys)).append_column(
        "row", pa.array(np.arange(len(nodes)))
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
    row_lists = groups["row_list"].combine_chunks()
    row_indices = np.asarray(row_lists.values)
    group_ids = np.asarray(row_lists.value_parent_indices())
    unique_indices = np.unique(
        group_ids << PLACE_BITS | np.asarray(nodes["slot"])[row_indices],
        return_index=True,
    )[1]
    offsets = np.searchsorted(
        group_ids[unique_indices], np.arange(len(groups) + 1)
    ).astype(np.int32)
    values = nodes.drop_columns(keys).take(row_indices[unique_indices])
    arrays = [pa.ListArray.from_arrays(offsets, column) for column in values.columns]
    return pa.record_batch(
        [groups[key].combine_chunks() for key in keys] + arrays, nodes.column_names
    )


def _pack_batches(
    keys: list[str], pool_nodes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= pool_nodes:
            yield _pack_record_batch(pa.concat_batches(buffer), keys)
            buffer = []
    if buffer:
        yield _pack_record_batch(pa.concat_batches(buffer), keys)


def pack_nodes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack node rows that have a ``slot`` into slices within each input partition. The rows may be in any order.

    Arrow converts the columns to lists with a single copy, whereas Spark's collect aggregates would sort the rows and
    handle each node as an object. This is only faster when batches have no byte limit, as set in ``build_session``.
    """
    ship_package(df.sparkSession)
    nodes = df.select(*keys, "slot", *get_variable_columns(df.columns))
    schema = ", ".join(
        f"{name} {dtype if name in keys else f'array<{dtype}>'}"
        for name, dtype in nodes.dtypes
    )
    return nodes.mapInArrow(
        partial(_pack_batches, [*keys], _POOL_NODES), schema
    ).withColumnRenamed("slot", "slots")


def bands(chunks: DataFrame, tiling: Tiling) -> DataFrame:
    """Split each chunk into bands, each containing the grid rows covered by one row of patches and its margin.

    A band spans node indices ``south`` to ``north`` and ``west`` to ``east``. ``dy`` and ``dx`` give the
    storage direction of its values along each axis.
    """
    start_indices = {
        f"i{axis}0": f"int(rint({name}0 * {NODES_PER_DEGREE}))"
        for axis, name in (("y", "lat"), ("x", "lon"))
    }
    df = derive(
        chunks,
        step="coalesce(step, 0)",
        dy="if(dlat < 0, -1, 1)",
        dx="if(dlon < 0, -1, 1)",
        **start_indices,
    )
    df = derive(df, iy1="iy0 + (ny - 1) * dy", ix1="ix0 + (nx - 1) * dx")
    df = derive(
        df, patch_y=f"explode({tiling.seeing('least(iy0, iy1)', 'greatest(iy0, iy1)')})"
    )
    df = derive(
        df,
        south=f"greatest(least(iy0, iy1), {tiling.origin('patch_y')})",
        north=f"least(greatest(iy0, iy1), {tiling.origin('patch_y')} + {tiling.side - 1})",
        west="least(ix0, ix1)",
        east="greatest(ix0, ix1)",
    )
    band = "slice(node_values, if(dy > 0, south - iy0, iy0 - north) * nx + 1, (north - south + 1) * nx) AS band"
    return df.selectExpr(
        *RUN_STEP_KEY,
        "patch_y",
        "south",
        "north",
        "west",
        "east",
        "dy",
        "dx",
        "name",
        band,
    )


def _pivot_variables(rows: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Pivot bands over the same nodes to one column per variable, deduplicating them. Conflicts get separate rows."""
    pivoted = rows.groupBy(*rows.drop("name", "band").columns)
    pivoted = pivoted.agg(
        *aliased_columns(
            **{
                name: f"collect_set(band) FILTER (WHERE name = '{name}')"
                for name in variables
            }
        )
    )
    num_layers = f"greatest(1, {', '.join(f'size({name})' for name in variables)})"
    pivoted = derive(pivoted, layer=f"explode(sequence(0, {num_layers} - 1))")
    return derive(pivoted, **{name: f"get({name}, layer)" for name in variables})


def split_bands(rows: DataFrame, tiling: Tiling, variables: Sequence[str]) -> DataFrame:
    """Split ``bands`` into slices. A single shuffle co-locates each row of patches, which ``assemble`` relies on."""
    pivoted = _pivot_variables(
        rows.repartition(get_task_count(rows), "patch_y", *RUN_STEP_KEY), variables
    )
    x_origin = tiling.origin("across")
    x_bounds = (
        f"greatest(west, {x_origin})",
        f"least(east, {x_origin} + {tiling.side - 1})",
    )

    def node_indices_expr(row_offset: str, column_template: str) -> str:
        first, last = (
            f"{row_offset} + {column_template.format(ix=bound)}" for bound in x_bounds
        )
        return f"flatten(transform(sequence(south, north), iy -> sequence({first}, {last})))"

    slots = node_indices_expr(
        f"(iy - {tiling.origin('patch_y')}) * {tiling.side}", f"{{ix}} - {x_origin}"
    )
    value_indices = node_indices_expr(
        "if(dy > 0, iy - south, north - iy) * (east - west + 1)",
        "if(dx > 0, {ix} - west, east - {ix})",
    )
    slice_spec = f"struct({tiling.wrapped('across')} AS patch_x, {slots} AS slots, {value_indices} AS entries)"
    slice_specs = f"transform({tiling.seeing('west', 'east')}, across -> {slice_spec})"
    arrays = (
        f"transform(cut.entries, entry -> {nan_to_null(f'{name}[entry]')}) AS {name}"
        for name in variables
    )
    slices_expr = f"inline(transform({slice_specs}, cut -> struct(cut.patch_x, cut.slots, {', '.join(arrays)})))"
    return pivoted.selectExpr("patch_y", *RUN_STEP_KEY, slices_expr)


def _reduce_max_per_slot(patches: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Deduplicate overlapping slices by keeping the maximum value per slot. Patches without overlaps are skipped."""
    duplicate_indices = "filter(sequence(0, size(slots) - 1), place -> array_position(slots, slots[place]) <= place)"
    slot_indices = "array_prepend(filter(repeats, place -> slots[place] = slot), int(array_position(slots, slot)) - 1)"
    patches = derive(
        patches,
        repeats=f"if(size(array_distinct(slots)) < size(slots), {duplicate_indices}, NULL)",
    )
    patches = derive(
        patches,
        holders=f"if(repeats IS NULL, NULL, transform(array_distinct(slots), slot -> {slot_indices}))",
    )

    def max_per_slot_expr(name: str) -> str:
        return f"coalesce(transform(holders, held -> array_max(transform(held, place -> {name}[place]))), {name})"

    return derive(
        patches,
        slots="array_distinct(slots)",
        **{name: max_per_slot_expr(name) for name in variables},
    )


def _slot_index_exprs(tiling: Tiling) -> dict[str, str]:
    """Build expressions for a patch's node count (``nodes``) and slot index (``places``) from its ``slots``."""
    padded_slots = f"array_union(slots, sequence(0, {tiling.side**2 - 1}))"
    slot_index = f"sort_array(transform({padded_slots}, (slot, place) -> shiftleft(slot, {PLACE_BITS}) | place))"
    return {"nodes": "size(slots)", "places": slot_index}


def assemble(slices: DataFrame, tiling: Tiling, keys: Sequence[str]) -> DataFrame:
    """Merge slices into one row per patch with an array per variable, keeping the maximum value where they overlap.

    Each array holds ``nodes`` values in arbitrary order. The low bits of ``places[slot]`` give the array index
    of that slot's node, which is out of bounds if the slot is empty.
    """
    variables = get_variable_columns(slices.columns)
    patches = slices.groupBy(*keys).agg(
        *aliased_columns(slices=f"collect_list(struct(slots, {', '.join(variables)}))")
    )
    patches = patches.select(
        *keys,
        *aliased_columns(
            **{name: f"flatten(slices.{name})" for name in ("slots", *variables)}
        ),
    )
    return _reduce_max_per_slot(patches, variables).select(
        *keys, *aliased_columns(**_slot_index_exprs(tiling)), *variables
    )


def trim_patches(patches: DataFrame, tiling: Tiling) -> DataFrame:
    """Prune assembled patches to the nodes in their ``needed`` slots."""
    node_index = f"get(places, slot) & {(1 << PLACE_BITS) - 1}"
    patches = derive(patches, slots=f"filter(needed, slot -> ({node_index}) < nodes)")
    patches = derive(patches, held=f"transform(slots, slot -> {node_index})")
    arrays = {
        name: f"transform(held, place -> get({name}, place))"
        for name in get_variable_columns(patches.columns)
    }
    return derive(patches, **_slot_index_exprs(tiling), **arrays).drop(
        "needed", "slots", "held"
    )
