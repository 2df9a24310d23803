"""Decode NetCDF forecasts and GeoTIFF elevation files into ``source_chunks`` and ``dem_tiles`` rows.

A forecast file is gigabytes in size, so no task reads a whole file. The first pass loads the headers into a
DataFrame, from which Spark plans each file's splits, filters them and distributes them across the cluster. The
second pass reads the raw values of the remaining splits. Spark then unpacks and chunks them (``stored_arrays``).
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, nullcontext
from functools import partial
from itertools import chain, groupby
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgecast.functions import derive
from ridgecast.operators import stored_arrays
from ridgecast.schema import NODES_PER_DEGREE
from ridgecast.session import checkpoint, ship_package, get_task_count
from ridgecast.sources import netcdf
from ridgecast.sources.geotiff import GeoTiff
from ridgecast.sources.tables import SCHEMAS
from ridgecast.sources.task_files import locate

_VALUES_PER_BATCH = 1_000_000
_ROWS_PER_BATCH = 1000

Variables = Mapping[str, netcdf.Variable]


class _FileFormat(NamedTuple):
    """Callbacks to open a file, read its ``header`` and ``fetch`` a split, with the schemas of their results."""

    open: Callable[[BinaryIO], AbstractContextManager]
    header: Callable[..., dict]
    header_columns: str
    fetch: Callable[..., dict]
    fetched_columns: str


class DecodeResult(NamedTuple):
    """The decoded rows, and the unreadable files or requested variables with their error in ``problem``."""

    rows: DataFrame
    unreadable: DataFrame


def _get_numeric_attributes(variable: netcdf.Variable, *names: str) -> list[float]:
    attr_arrays = (
        np.ravel(variable.attrs[name]) for name in names if name in variable.attrs
    )
    return [
        float(value)
        for values in attr_arrays
        if values.dtype.kind in "iuf"
        for value in values
    ]


def _read_forecast_header(variables: Variables) -> dict:
    axes = variables.keys() & {
        *chain(*stored_arrays.HORIZONTAL_AXIS_NAMES),
        *stored_arrays.LEVELS,
    }
    return {
        "axes": [
            (axis, np.asarray(variables[axis][()], float))
            for axis in axes
            if len(variables[axis].shape) == 1
        ],
        "variables": [
            {
                "var_name": name,
                "dimensions": variable.dimensions,
                "shape": variable.shape,
                "scale_factor": [
                    *_get_numeric_attributes(variable, "scale_factor"),
                    1.0,
                ][0],
                "add_offset": [*_get_numeric_attributes(variable, "add_offset"), 0.0][
                    0
                ],
                "fill_values": _get_numeric_attributes(
                    variable, "_FillValue", "missing_value"
                ),
            }
            for name, variable in variables.items()
        ],
    }


def _read_slabs(variables: Variables, stretch: dict) -> dict:
    """Read and concatenate the requested ``slabs`` of a field, using a single read if all are requested."""
    variable = variables[stretch["var_name"]]
    slab_ids = stretch["slabs"]
    leading_shape = variable.shape[:-2]
    indices = (
        [()]
        if len(slab_ids) == math.prod(leading_shape)
        else np.transpose(np.unravel_index(slab_ids, leading_shape)).tolist()
    )
    return {
        "stored": np.concatenate(
            [np.ravel(variable[tuple(index)]) for index in indices], dtype=float
        )
    }


def _read_elevation_header(image: GeoTiff) -> dict:
    return {
        name: getattr(image, name)
        for name in ("height", "width", "north", "west", "dlat", "dlon")
    }


def _read_elevation_window(image: GeoTiff, window: dict) -> dict:
    elevations = image.window(
        *(window[name] for name in ("first_row", "first_column", "ny", "nx"))
    )
    return {"stored": elevations.ravel(), "void": image.void}


_FORECAST_FORMAT = _FileFormat(
    netcdf.open_variables,
    _read_forecast_header,
    "axes map<string, array<double>>, variables array<struct<var_name: string, dimensions: array<string>,"
    " shape: array<int>, scale_factor: double, add_offset: double, fill_values: array<double>>>",
    _read_slabs,
    "stored array<double>",
)
_ELEVATION_FORMAT = _FileFormat(
    lambda stream: nullcontext(GeoTiff(stream)),
    _read_elevation_header,
    "height int, width int, north double, west double, dlat double, dlon double",
    _read_elevation_window,
    "stored array<float>, void float",
)


def _open_input_file(uri: str) -> BinaryIO:
    file_system, path = locate(uri)
    return file_system.open_input_file(path)


def _read_headers(kind: _FileFormat, files: Iterable[dict]) -> Iterator[dict]:
    for file in files:
        try:
            with _open_input_file(file["file_path"]) as stream, kind.open(
                stream
            ) as dataset:
                header = kind.header(dataset)
        except (FileNotFoundError, ImportError, LookupError, ValueError) as error:
            header = {"problem": f"{type(error).__name__}: {error}"}
        yield file | header


def _read_splits(kind: _FileFormat, pieces: Iterable[dict]) -> Iterator[dict]:
    for uri, file_splits in groupby(pieces, lambda split: split["file_path"]):
        try:
            with _open_input_file(uri) as stream, kind.open(stream) as dataset:
                yield from (split | kind.fetch(dataset, split) for split in file_splits)
        except (LookupError, ValueError, zlib.error) as error:
            raise ValueError(f"The values of {uri} cannot be read: {error}") from error


def _apply_reader(
    rows: DataFrame, reader: Callable[[Iterable[dict]], Iterator[dict]], columns: str
) -> DataFrame:
    """Apply ``reader`` to each partition to add ``columns``, emitting Arrow batches of bounded size."""
    ship_package(rows.sparkSession)
    schema = StructType([*rows.schema, *StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, value_count = [], 0
        for row in reader(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            value_count += len(row.get("stored", ()))
            if value_count >= _VALUES_PER_BATCH or len(buffer) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, value_count = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(read_partition, schema)


def _load_headers(files: DataFrame, kind: _FileFormat) -> DataFrame:
    files = files.select("object_key", "file_path").repartition(
        get_task_count(files), "file_path"
    )
    return checkpoint(
        _apply_reader(
            files,
            partial(_read_headers, kind),
            f"problem string, {kind.header_columns}",
        )
    )


def _filled(pieces: DataFrame, kind: _FileFormat) -> DataFrame:
    splits_df = pieces.repartition(
        get_task_count(pieces), "file_path", "bundle"
    ).sortWithinPartitions("file_path")
    return _apply_reader(splits_df, partial(_read_splits, kind), kind.fetched_columns)


def _get_read_errors(pieces: DataFrame) -> DataFrame:
    return (
        pieces.where("problem IS NOT NULL").select("object_key", "problem").distinct()
    )


def decode_forecasts(
    files: DataFrame, wanted: str = "true", any_spacing: bool = False
) -> DecodeResult:
    """Decode forecast files (``object_key``, ``file_path``) into chunks, reading only slabs that match ``wanted``.

    ``wanted`` is a SQL predicate on ``var_name``, ``level_hpa`` and ``step``. Fields whose grid spacing is not a
    quarter degree are reported as unreadable, unless ``any_spacing`` is set.
    """
    headers_df = stored_arrays.with_horizontal_axes(
        _load_headers(files, _FORECAST_FORMAT)
    )
    fields_df = stored_arrays.select_fields(
        headers_df, None if any_spacing else 1 / NODES_PER_DEGREE, wanted
    )
    raw_df = _filled(
        stored_arrays.split_into_bundles(fields_df.where("problem IS NULL")),
        _FORECAST_FORMAT,
    )
    return DecodeResult(
        stored_arrays.chunks(raw_df),
        _get_read_errors(headers_df).union(_get_read_errors(fields_df)),
    )


def list_elevation_windows(files: DataFrame) -> DataFrame:
    """List the tiles in ``files`` with their footprints, reading only the headers and no elevation values.

    The provider is the object key's top-level directory. An unreadable file yields one row with ``problem`` set.
    """
    return derive(
        stored_arrays.plan_read_windows(_load_headers(files, _ELEVATION_FORMAT)),
        tile_id="shiftrightunsigned(xxhash64(object_key, first_row, first_column), 1)",
        provider="substring_index(object_key, '/', 1)",
    )


def read_windows(windows_df: DataFrame) -> DataFrame:
    """Read windows from ``list_elevation_windows`` as ``dem_tiles`` rows, keeping their ``object_key``."""
    tiles_df = stored_arrays.with_posts(_filled(windows_df, _ELEVATION_FORMAT))
    return tiles_df.select(
        *StructType.fromDDL(SCHEMAS["dem_tiles"]).names, "object_key"
    )


def decode_elevation(files: DataFrame) -> DecodeResult:
    """Decode all tiles in the given elevation files (``object_key``, ``file_path``)."""
    windows_df = list_elevation_windows(files)
    return DecodeResult(
        read_windows(windows_df.where("problem IS NULL")), _get_read_errors(windows_df)
    )
