"""Validate decoded source files and explode their arrays into grid rows."""

import math
from collections.abc import Mapping
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame

from ridgecast.functions import derive, aliased_columns, object_keys, over, text
from ridgecast.functions.numeric import clamp, nan_to_null, number
from ridgecast.operators.grid import CLIP_PADDING, is_skipped
from ridgecast.operators.regions import get_level_boxes
from ridgecast.operators.skew import Lookup, join_lookup, broadcast_if_small
from ridgecast.operators.spatial import BOX_COLUMNS, IS_REVERSED
from ridgecast.schema import (
    MAX_STEP,
    NODES_PER_DEGREE,
    RUN_KEY,
    RUN_STEP_KEY,
    VARIABLE_LEVELS,
)
from ridgecast.session import get_task_count

CHUNK_KEY = ("object_key", "var_name", "level_hpa", "step", "lat0", "lon0")
HAS_VALID_SIZE = "(size(node_values) <=> bigint(ny) * nx)"
_GEOMETRY = ("lat0", "lon0", "dlat", "dlon", "ny", "nx")
_EXTENT = ("lat0", "(lat0 + (ny - 1) * dlat)", "lon0", "(lon0 + (nx - 1) * dlon)")
_SQUARE, _SQUARE_DEG = ("square_y", "square_x"), 2

# Exploding uses about 500 bytes per node. A zone spans 16 grid lines, or at most 23,040 nodes.
NODES_PER_TASK = 500_000
_ZONE_BITS = 4

# Milliarcseconds per degree. Every common grid spacing is a whole number of milliarcseconds.
ANY_SPACING_PER_DEGREE = 3_600_000
NO_ALIASES: Mapping[str, str] = MappingProxyType({})


class ChunkSelection(NamedTuple):
    """The chunks to read from a file: each variable's pressure level, the last step, and variable aliases.

    ``aliases`` maps a name used in the files, such as ``t2m``, to the canonical source variable.
    """

    levels: Mapping[str, int | None] = VARIABLE_LEVELS
    last_step: int = MAX_STEP
    aliases: Mapping[str, str] = NO_ALIASES


def with_run_columns(files: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``model`` and ``init_time`` parsed from ``object_key``. Each is null if it cannot be determined."""
    files = derive(
        files,
        code=object_keys.model_code("object_key"),
        init_time=object_keys.parse_timestamp(
            object_keys.extract_first_timestamp("object_key")
        ),
    )
    return files.join(models.select("code", "model"), "code", "left").drop("code")


def _with_status(files: DataFrame, models: DataFrame) -> DataFrame:
    # Files with a null run key would all fall into one window partition, so partition those by object key too.
    run_window = over(
        [*RUN_KEY, "if(model IS NULL OR init_time IS NULL, object_key, '')"]
    )
    status = (
        "CASE WHEN model IS NULL THEN 'unknown_model' WHEN init_time IS NULL THEN 'bad_time'"
        f" WHEN object_key < max(object_key) {run_window} THEN 'superseded' ELSE 'accepted' END"
    )
    return derive(with_run_columns(files, models), status=status)


def get_file_statuses(chunks: DataFrame, models: DataFrame) -> DataFrame:
    """Return each file's run and ``status``. Only the object keys are read."""
    return _with_status(chunks.select("object_key").distinct(), models)


def accepted(statuses: DataFrame) -> DataFrame:
    """Return the file to use for each run: the greatest object key with a known model and a valid run time."""
    return statuses.filter("status = 'accepted'").select(*RUN_KEY, "object_key")


def get_rejected_files(statuses: DataFrame) -> DataFrame:
    """Return the rejected files with the rejection reason."""
    return statuses.filter("status <> 'accepted'").selectExpr(
        "object_key", "status AS reason"
    )


def validate_files(chunks: DataFrame, models: DataFrame) -> DataFrame:
    """Return one row per file with its run, status, and counts of total and malformed chunks."""
    distinct_chunks = chunks.selectExpr(
        *CHUNK_KEY, f"{HAS_VALID_SIZE} AS is_sound"
    ).distinct()
    files = distinct_chunks.groupBy("object_key").agg(
        *aliased_columns(chunks="count(*)", broken_chunks="count_if(NOT is_sound)")
    )
    return _with_status(files, models).select(
        "object_key", *RUN_KEY, "status", "chunks", "broken_chunks"
    )


def broken_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunks whose values are missing or do not match their shape, with the reason."""
    malformed = chunks.filter(f"NOT {HAS_VALID_SIZE}").dropDuplicates([*CHUNK_KEY])
    return derive(
        malformed, reason="if(node_values IS NULL, 'no_values', 'wrong_length')"
    )


def _coordinate_exprs(per_degree: int = NODES_PER_DEGREE) -> dict[str, str]:
    return {
        "lat": f"iy / {number(per_degree)} - 90",
        "lon": f"ix / {number(per_degree)}",
    }


def _node_row_expr(line: str, per_degree: int = NODES_PER_DEGREE) -> str:
    return f"int(rint((lat0 + {line} * dlat + 90) * {per_degree}))"


def _with_node_indices(
    entries: DataFrame, per_degree: int = NODES_PER_DEGREE
) -> DataFrame:
    """Convert array index ``entry`` to grid indices ``iy`` (from the South Pole) and ``ix`` (east from longitude 0)."""
    scaled_lon = f"(lon0 + entry % nx * dlon) * {per_degree}"
    return derive(
        entries,
        iy=_node_row_expr("entry div nx", per_degree),
        ix=f"pmod(int(rint({scaled_lon})), {360 * per_degree})",
    )


def _split_by_latitude_zone(chunks: DataFrame) -> DataFrame:
    """Split each chunk into one slice per latitude ``zone``. ``top`` is the slice's first line within the chunk."""
    zones = f"transform(sequence(0, ny - 1), line -> shiftright({_node_row_expr('line')}, {_ZONE_BITS}))"
    slices = derive(derive(chunks, zones=zones), zone="explode(array_distinct(zones))")
    slices = derive(
        slices,
        top="int(array_position(zones, zone)) - 1",
        lines="size(zones) - size(array_remove(zones, zone))",
    )
    return derive(slices, node_values="slice(node_values, top * nx + 1, lines * nx)")


def explode_chunks(chunks: DataFrame) -> DataFrame:
    """Return one row per file, variable, level, step and node, taking the maximum value where chunks overlap.

    Chunks can only overlap within the same file, variable, level, step and latitude zone. Deduplicated chunks are
    repartitioned on that key while still compact arrays, so the exploded values are never shuffled. A task holds
    all its nodes in memory, so the values are counted first to choose the number of partitions.
    """
    field_key = ("object_key", "var_name", "level_hpa", "step")
    valid_chunks = chunks.filter(HAS_VALID_SIZE)
    num_values = valid_chunks.selectExpr("sum(size(node_values))").first()[0] or 0
    num_partitions = max(get_task_count(chunks), math.ceil(num_values / NODES_PER_TASK))
    slices = _split_by_latitude_zone(
        derive(
            valid_chunks.distinct(),
            var_name="lower(var_name)",
            step="coalesce(step, 0)",
        )
    )
    entries = slices.repartition(num_partitions, *field_key, "zone").selectExpr(
        "*", "posexplode(node_values) AS (place, node_value)"
    )
    entries = _with_node_indices(derive(entries, entry="top * nx + place"))
    nodes = entries.groupBy(*field_key, "zone", "iy", "ix")
    return nodes.agg(
        *aliased_columns(
            **_coordinate_exprs(), node_value=f"max({nan_to_null('node_value')})"
        )
    ).drop("zone")


def _canonical_variable_expr(aliases: Mapping[str, str]) -> str:
    """Build a SQL expression that maps ``var_name`` to its canonical source variable, ignoring case."""
    cases = "".join(
        f" WHEN {text(alias.lower())} THEN {text(name)}"
        for alias, name in aliases.items()
    )
    return (
        f"CASE lower(var_name){cases} ELSE lower(var_name) END"
        if aliases
        else "lower(var_name)"
    )


def selection_predicate(
    levels: Mapping[str, int | None] = VARIABLE_LEVELS,
    last_step: int = MAX_STEP,
    aliases: Mapping[str, str] = NO_ALIASES,
) -> str:
    """Build a SQL predicate that selects chunks for the grid by ``var_name``, ``level_hpa`` and ``step``."""
    field_filter = " OR ".join(
        f"(level_hpa {'IS NULL' if level is None else f'= {level}'} AND {_canonical_variable_expr(aliases)} = '{name}')"
        for name, level in levels.items()
    )
    return f"(({field_filter}) AND (step IS NULL OR step BETWEEN 0 AND {last_step}))"


def select_valid_chunks(
    chunks: DataFrame, files: DataFrame, models: DataFrame, selection: ChunkSelection
) -> DataFrame:
    """Return the valid, selected chunks of ``files`` with their run and ``name``, excluding each model's ``skip_vars``."""
    selected = derive(
        chunks.filter(f"{selection_predicate(*selection)} AND {HAS_VALID_SIZE}"),
        name=_canonical_variable_expr(selection.aliases),
    )
    run_chunks = join_lookup(
        selected,
        files.select("object_key", *RUN_KEY),
        ["object_key"],
        spread_by="step, lat0, lon0",
    )
    return run_chunks.join(models.select("model", "skip_vars"), "model").filter(
        f"NOT {is_skipped('name')}"
    )


def find_unusable_files(
    files: DataFrame,
    chunks: DataFrame,
    models: DataFrame,
    selection: ChunkSelection = ChunkSelection(),
) -> DataFrame:
    """Return the ``files`` (``object_key``, ``model``, ``init_time``) that would produce no grid rows, with the reason."""
    valid_chunks = select_valid_chunks(chunks, files.dropna(), models, selection)
    unusable_files = files.join(
        valid_chunks.select("object_key").distinct(), "object_key", "left_anti"
    )
    reason = "if(init_time IS NULL, 'bad_time', 'no_usable_chunk')"
    return unusable_files.selectExpr("model", "object_key", f"{reason} AS reason")


def _explode_to_squares(
    rows: DataFrame, south: str, north: str, west: str, east: str
) -> DataFrame:
    """Explode each row into one row per two-degree grid square that its extent intersects."""
    south_index, north_index = (
        f"int(floor(({clamp(lat, -90, 90)} + 90) / {_SQUARE_DEG}))"
        for lat in (south, north)
    )
    west_index, east_index = (
        f"int(floor({clamp(lon, -720, 720)} / {_SQUARE_DEG}))" for lon in (west, east)
    )
    rows = derive(rows, square_y=f"explode(sequence({south_index}, {north_index}))")
    rows = derive(rows, square_x=f"explode(sequence({west_index}, {east_index}))")
    return derive(rows, square_x=f"pmod(square_x, {360 // _SQUARE_DEG})")


def _get_squares_near_boxes(boxes: DataFrame, padding: float) -> DataFrame:
    padded_bounds = (
        f"({bound} {sign} {number(padding)})"
        for bound, sign in zip(BOX_COLUMNS, "-+-+")
    )
    return (
        _explode_to_squares(
            get_level_boxes(boxes).filter(f"NOT {IS_REVERSED}"), *padded_bounds
        )
        .select(*_SQUARE)
        .distinct()
    )


def _filter_chunks_by_squares(chunks: DataFrame, squares: DataFrame) -> DataFrame:
    """Keep the chunks that intersect ``squares``. The check runs once per footprint, without reading values."""
    intersecting = _explode_to_squares(
        chunks.select(*_GEOMETRY).distinct(), *_EXTENT
    ).join(squares, [*_SQUARE], "left_semi")
    return join_lookup(
        chunks,
        intersecting.select(*_GEOMETRY).distinct(),
        _GEOMETRY,
        "object_key, var_name, step",
    )


def filter_near_boxes(chunks: DataFrame, boxes: DataFrame) -> DataFrame:
    """Keep the chunks that may be needed to process ``boxes`` (rows of ``job_regions``)."""
    return _filter_chunks_by_squares(
        chunks, broadcast_if_small(_get_squares_near_boxes(boxes, CLIP_PADDING))
    )


def to_grid(
    chunks: DataFrame,
    files: DataFrame,
    models: DataFrame,
    selection: ChunkSelection = ChunkSelection(),
    boxes: DataFrame | None = None,
    per_degree: int = NODES_PER_DEGREE,
    padding: float = CLIP_PADDING,
) -> DataFrame:
    """Build grid rows from the ``accepted`` files, rounding coordinates to 1 / ``per_degree`` of a degree.

    Chunks that cover the same nodes are first pivoted to one array column per variable, so each node is
    exploded once instead of once per variable. If ``boxes`` (rows of ``job_regions``) is given, chunks and
    nodes in squares more than ``padding`` degrees from every box are dropped before the shuffle.
    """
    squares = (
        None
        if boxes is None
        else broadcast_if_small(_get_squares_near_boxes(boxes, padding))
    )
    valid_chunks = select_valid_chunks(
        chunks if squares is None else _filter_chunks_by_squares(chunks, squares),
        files,
        models,
        selection,
    )
    # Chunks whose names differ in case are not duplicates, so they must be grouped separately.
    valid_chunks = derive(
        valid_chunks,
        spelling="CASE var_name WHEN name THEN 'a' WHEN upper(name) THEN 'A' ELSE var_name END",
    )
    array_exprs = {
        name: f"any_value(if(name = '{name}', node_values, NULL), true)"
        for name in selection.levels
    }
    pivoted = valid_chunks.groupBy(*_GEOMETRY, *RUN_STEP_KEY, "spelling").agg(
        *aliased_columns(**array_exprs)
    )
    entries = derive(
        pivoted, step="coalesce(step, 0)", entry="explode(sequence(0, ny * nx - 1))"
    )
    entries = _with_node_indices(entries, per_degree)
    if squares is not None:
        square_size = _SQUARE_DEG * per_degree
        bucketed = derive(
            entries,
            square_y=f"int(iy DIV {square_size})",
            square_x=f"int(ix DIV {square_size})",
        )
        entries = bucketed.join(squares, [*_SQUARE], "left_semi")
    value_exprs = {
        name: f"max({nan_to_null(f'get({name}, entry)')})" for name in selection.levels
    }
    return (
        entries.groupBy(*RUN_STEP_KEY, "iy", "ix")
        .agg(*aliased_columns(**_coordinate_exprs(per_degree), **value_exprs))
        .drop("iy", "ix")
    )


def _find_covering_files(kept: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the files where every step covers all squares of ``boxes``, with node spacing of at most one square."""
    required_squares = Lookup.of(
        derive(_get_squares_near_boxes(boxes, 0), is_asked="true"), squares="count(*)"
    )
    footprints = kept.selectExpr(
        "object_key", "coalesce(step, 0) AS step", *_GEOMETRY
    ).distinct()
    footprint_squares = _explode_to_squares(footprints, *_EXTENT).join(
        required_squares.side, [*_SQUARE], "left"
    )
    step_coverage = footprint_squares.groupBy("object_key", "step").agg(
        *aliased_columns(
            squares="count(DISTINCT square_y, square_x, is_asked)",
            gap="max(greatest(abs(dlat), abs(dlon)))",
        )
    )
    covers = f"every(squares = {required_squares.figures['squares']} AND gap <= {_SQUARE_DEG})"
    return (
        step_coverage.groupBy("object_key")
        .agg(*aliased_columns(covers=covers))
        .filter("covers")
        .select("object_key")
    )


def to_own_lattices(
    chunks: DataFrame,
    files: DataFrame,
    models: DataFrame,
    selection: ChunkSelection = ChunkSelection(),
    boxes: DataFrame | None = None,
) -> DataFrame:
    """Run ``to_grid`` at each file's native spacing. If ``boxes`` is given, keep every node their cells may need.

    If a file covers the boxes, a cell's corner nodes and nearest node lie within one square's diagonal, so the
    file is clipped. If it is coarser or does not fully cover a box, they can be anywhere, so all nodes are kept.
    """
    if boxes is None:
        return to_grid(
            chunks, files, models, selection, per_degree=ANY_SPACING_PER_DEGREE
        )
    covering_files = broadcast_if_small(
        _find_covering_files(
            select_valid_chunks(chunks, files, models, selection), boxes
        )
    )
    files_to_clip, unclipped_files = (
        files.join(covering_files, "object_key", how)
        for how in ("left_semi", "left_anti")
    )
    clipped_grid = to_grid(
        chunks,
        files_to_clip,
        models,
        selection,
        boxes,
        ANY_SPACING_PER_DEGREE,
        _SQUARE_DEG * math.sqrt(2),
    )
    return clipped_grid.union(
        to_own_lattices(chunks, unclipped_files, models, selection)
    )
