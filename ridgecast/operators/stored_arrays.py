"""Plan reads of forecast and elevation files from their headers, and decode the raw arrays into table rows.

Field selection, grid geometry, slab and window layout, value decoding and chunking are all implemented here as
DataFrame transformations. ``sources.native`` only reads the headers and raw values.
"""

from pyspark.sql import DataFrame

from ridgecast.functions import derive, add_optimizer_barrier, over
from ridgecast.operators.lattices import FILE_TOLERANCE_DEG

ROWS_PER_CHUNK = 8
POSTS_PER_TILE = 512
# Approximate number of values per read, enough to amortize the cost of opening a file.
VALUES_PER_BUNDLE = 2_000_000

# Recognized axis names in forecast files.
HORIZONTAL_AXIS_NAMES = (("latitude", "longitude"), ("lat", "lon"))
TIMES = ("time", "valid_time", "step")
LEVELS = ("level", "pressure_level", "isobaricInhPa")

_FILE_COLUMNS = ("object_key", "file_path", "problem")
_LATTICE_COLUMNS = ("lat0", "lon0", "dlat", "dlon", "ny", "nx")
_SLAB_COLUMNS = ("var_name", "level_hpa", "step", *_LATTICE_COLUMNS)


def with_horizontal_axes(headers: DataFrame) -> DataFrame:
    """Add the horizontal axis pairs found in each forecast file, setting ``problem`` if there are none."""
    axis_pairs = f"array({', '.join(f'array{pair}' for pair in HORIZONTAL_AXIS_NAMES)})"
    files = derive(
        headers,
        horizontals=f"filter({axis_pairs}, pair -> forall(pair, axis -> map_contains_key(axes, axis)))",
    )
    missing_axes_error = "if(size(horizontals) = 0, 'The file has no latitude and longitude axes.', NULL)"
    return derive(files, problem=f"coalesce(problem, {missing_axes_error})")


def _explode_fields(files: DataFrame) -> DataFrame:
    """Explode files to one row per variable that spans both horizontal axes, with the role of each dimension."""
    is_field = (
        "exists(horizontals, pair -> size(array_except(pair, variable.dimensions)) = 0)"
    )
    fields = files.selectExpr(
        *_FILE_COLUMNS,
        "axes",
        "horizontals",
        f"inline(filter(variables, variable -> {is_field}))",
    )
    is_level = f"axis IN {LEVELS} AND map_contains_key(axes, axis)"
    role = f"CASE WHEN axis IN {TIMES} THEN 'time' WHEN {is_level} THEN 'level' END"
    fields = derive(fields, roles=f"transform(dimensions, axis -> {role})")
    is_supported = "array_contains(horizontals, slice(dimensions, -2, 2)) AND size(array_compact(roles)) = size(roles) - 2"
    error_message = "'The variable ' || var_name || ' has axes that cannot be read: ' || array_join(dimensions, ', ') || '.'"
    return derive(fields, problem=f"if({is_supported}, NULL, {error_message})")


def _with_lattice(fields: DataFrame, spacing: float | None) -> DataFrame:
    """Add the origin, signed step and length of both axes. The step is ``spacing`` if given, otherwise inferred."""
    for axis, dim_index in (("lat", -2), ("lon", -1)):
        fields = derive(fields, nodes=f"axes[element_at(dimensions, {dim_index})]")
        step_column = f"d{axis}"
        step_size = (
            f"{spacing}D"
            if spacing
            else "(array_max(nodes) - array_min(nodes)) / greatest(size(nodes) - 1, 1)"
        )
        sign = "if(try_element_at(nodes, -1) < get(nodes, 0), -1, 1)"
        fields = derive(
            fields,
            **{f"{axis}0": "get(nodes, 0)", step_column: f"{sign} * {step_size}"},
        )
        max_deviation = f"array_max(transform(nodes, (node, at) -> abs(node - get(nodes, at - 1) - {step_column})))"
        is_irregular = f"isnan({step_column}) OR {max_deviation} > {0 if spacing else FILE_TOLERANCE_DEG}D + 1e-5 * abs({step_column})"
        spacing_error = f"if({is_irregular}, 'The nodes are not ' || abs({step_column}) || ' degrees apart.', NULL)"
        fields = derive(fields, problem=f"coalesce(problem, {spacing_error})")
    return derive(fields, ny="element_at(shape, -2)", nx="element_at(shape, -1)")


def _product_expr(lengths: str) -> str:
    return f"aggregate({lengths}, 1L, (total, factor) -> total * factor)"


def _last_axis_expr(role: str) -> str:
    return f"array_max(transform(roles, (role, at) -> if(role = '{role}', at, NULL)))"


def _slab_index_expr(role: str) -> str:
    """Build an expression for the index of ``slab`` on a field's time or level axis, or null without that axis."""
    return f"int(slab DIV {role}_stride % {role}_length)"


_STEP = _slab_index_expr("time")
_LEVEL = f"try_cast(get(levels, {_slab_index_expr('level')}) AS int)"


def select_fields(files: DataFrame, spacing: float | None, wanted: str) -> DataFrame:
    """Return one row per field, with its lattice and the indices of the ``slabs`` matching the ``wanted`` predicate.

    ``files`` is the output of ``with_horizontal_axes``. Slabs are indexed in storage order. Fields with an unsupported
    axis or irregular spacing have ``problem`` set. Fields that are empty or have no matching slab are dropped.
    """
    fields = _with_lattice(
        _explode_fields(files).filter("array_min(shape) > 0"), spacing
    )
    fields = derive(
        fields,
        lengths="zip_with(shape, roles, (length, role) -> if(role IS NULL, 1, length))",
        time_axis=_last_axis_expr("time"),
        level_axis=_last_axis_expr("level"),
    )
    layout = {"levels": "axes[get(dimensions, level_axis)]"}
    for role in ("time", "level"):
        layout[f"{role}_length"] = f"get(lengths, {role}_axis)"
        layout[f"{role}_stride"] = _product_expr(
            f"slice(lengths, {role}_axis + 2, size(lengths))"
        )
    # The two inner lambdas bind `step` and `level_hpa` for each slab so that the predicate can reference them.
    matches_predicate = f"exists(array({_STEP}), step -> exists(array({_LEVEL}), level_hpa -> ({wanted})))"
    slabs = f"filter(sequence(0L, {_product_expr('lengths')} - 1), slab -> {matches_predicate})"
    output_columns = (
        *_FILE_COLUMNS,
        "var_name",
        *_LATTICE_COLUMNS,
        *layout,
        "slabs",
        "scale_factor",
        "add_offset",
        "fill_values",
    )
    return add_optimizer_barrier(
        derive(derive(fields, **layout), slabs=slabs).select(*output_columns), "slabs"
    ).filter("size(slabs) > 0")


def split_into_bundles(fields: DataFrame) -> DataFrame:
    """Split each field's ``slabs`` into batches and assign ``bundle`` ids, so large files are read in parallel."""
    fields = derive(fields, area="bigint(ny) * nx")
    value_offset = f"sum(size(slabs) * area) {over(['file_path'], 'var_name')} - size(slabs) * area"
    fields = derive(
        fields,
        before=value_offset,
        stretch=f"int(greatest({VALUES_PER_BUNDLE} DIV area, 1))",
    )
    batches = derive(fields, start="explode(sequence(0, size(slabs) - 1, stretch))")
    bundle_id = f"int((before + start * area) DIV {VALUES_PER_BUNDLE})"
    batches = derive(
        batches, slabs="slice(slabs, start + 1, stretch)", bundle=bundle_id
    )
    return batches.drop("area", "before", "stretch", "start")


def chunks(filled: DataFrame) -> DataFrame:
    """Decode raw ``stored`` slab values into ``source_chunks`` rows, in physical units with NaN for fill values."""
    slabs = derive(
        filled.selectExpr("*", "posexplode(slabs) AS (place, slab)"),
        step=_STEP,
        level_hpa=_LEVEL,
    )
    bands = derive(slabs, top=f"explode(sequence(0, ny - 1, {ROWS_PER_CHUNK}))")
    num_rows = f"least({ROWS_PER_CHUNK}, ny - top)"
    raw_values = f"slice(stored, (place * ny + top) * nx + 1, {num_rows} * nx)"
    bands = derive(bands, lat0="lat0 + top * dlat", ny=num_rows, stored=raw_values)
    can_skip_decoding = "scale_factor = 1 AND add_offset = 0 AND NOT arrays_overlap(stored, fill_values)"
    decoded = "if(array_contains(fill_values, entry), double('NaN'), entry * scale_factor + add_offset)"
    values = f"cast(if({can_skip_decoding}, stored, transform(stored, entry -> {decoded})) AS array<float>) AS node_values"
    # If inlined into a higher-order function, the slice would be interpreted and copy the whole slab for every band.
    return add_optimizer_barrier(bands, "stored").selectExpr(
        "object_key", *_SLAB_COLUMNS, values
    )


def plan_read_windows(headers: DataFrame) -> DataFrame:
    """Return one row per elevation read window, with its footprint and ``bundle``, or per file with a ``problem``.

    Adjacent windows share edge posts to avoid coverage gaps. A raster with a single row or column has no windows.
    """
    windows = headers.filter("problem IS NOT NULL OR least(height, width) > 1")
    for offset_column, extent in (("first_row", "height"), ("first_column", "width")):
        windows = derive(
            windows,
            **{
                offset_column: f"explode_outer(sequence(0, {extent} - 2, {POSTS_PER_TILE}))"
            },
        )
    windows = derive(
        windows,
        ny=f"least({POSTS_PER_TILE + 1}, height - first_row)",
        nx=f"least({POSTS_PER_TILE + 1}, width - first_column)",
    )
    return windows.selectExpr(
        *_FILE_COLUMNS,
        f"int((bigint(first_row) * width + bigint(first_column) * ny) DIV {VALUES_PER_BUNDLE}) AS bundle",
        *("first_row", "first_column", "ny", "nx"),
        "north - (first_row + ny - 1) * dlat AS min_lat",
        "north - first_row * dlat AS max_lat",
        "west + first_column * dlon AS min_lon",
        "west + (first_column + nx - 1) * dlon AS max_lon",
    )


def with_posts(filled: DataFrame) -> DataFrame:
    """Add ``posts`` from each window's ``stored`` values, replacing the file's nodata value (``void``) with NaN."""
    masked = "transform(stored, post -> if(post = void, float('NaN'), post))"
    return derive(filled, posts=f"if(array_contains(stored, void), {masked}, stored)")
