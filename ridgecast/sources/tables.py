"""The input tables and their declared schemas."""

from collections.abc import Callable
from copy import copy

from pyspark.sql import DataFrame, SparkSession

from ridgecast.schema import MEASURES, TERRAIN_FIELDS, VARIABLES, float_fields_ddl
from ridgecast.sources.folders import (
    is_directory,
    join_path,
    find_last_match,
    escape_glob,
)
from ridgecast.sources.listings import stream_options

_BOX_FIELDS = "min_lat double, max_lat double, min_lon double, max_lon double"
_LISTING_FIELDS = "object_key string, modified timestamp_ntz, size_bytes bigint"
_MEASURE_FIELDS = f"valid_time timestamp_ntz, {float_fields_ddl(MEASURES)}"
_PARTITION_FIELDS = "model string, run_date date, run_hour int, h3_res int"
_GEOMETRY_FIELDS = "geometry_wkb binary, lat float, lon float, area_km2 float"

# Current and legacy schemas of the published data files, excluding partition columns.
FORECAST_FILE_SCHEMA = f"h3_index bigint, {_MEASURE_FIELDS}"
LEGACY_FILE_SCHEMA = f"h3_index string, {_MEASURE_FIELDS}, {_GEOMETRY_FIELDS}"

SCHEMAS = {
    "forecast_models": "model string, code string, interval_hours int, skip_vars array<string>",
    "source_listing": _LISTING_FIELDS,
    "output_listing": f"{_LISTING_FIELDS}, row_group_bytes array<bigint>",
    "source_chunks": (
        "object_key string, var_name string, level_hpa int, step int, lat0 double, lon0 double,"
        " dlat double, dlon double, ny int, nx int, node_values array<float>"
    ),
    "forecast_grid": (
        f"model string, init_time timestamp_ntz, step int, lat double, lon double, {float_fields_ddl(VARIABLES)}"
    ),
    "job_regions": (
        f"region_id bigint, region_name string, {_BOX_FIELDS}, resolutions array<int>, force_raster boolean"
    ),
    "hex_cells": "h3_index bigint, h3_res int, lat double, lon double",
    "cell_terrain": f"h3_index bigint, h3_res int, {float_fields_ddl(TERRAIN_FIELDS)}",
    "dem_tiles": f"tile_id bigint, provider string, {_BOX_FIELDS}, ny int, nx int, posts array<float>",
    "dem_pixels": "region_id bigint, iy int, ix int, elev float",
    "published_forecast": f"{FORECAST_FILE_SCHEMA}, {_PARTITION_FIELDS}",
    "legacy_forecast": f"h3_index string, {_MEASURE_FIELDS}, {_PARTITION_FIELDS}, {_GEOMETRY_FIELDS}",
}

BYTES_PER_BATCH = 64 * 1024**3


def column_names(table: str) -> list[str]:
    """Return the column names of an input table in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(",")]


def _validate_table_names(
    tables: dict[str, str | DataFrame],
) -> dict[str, str | DataFrame]:
    if unknown := sorted(tables.keys() - SCHEMAS.keys()):
        raise ValueError(f"Unknown tables: {', '.join(unknown)}.")
    return tables


class Tables:
    """A job's input tables, looked up by name: ``tables["hex_cells"]``.

    Each table is read from the Parquet file or directory ``<folder>/<name>.parquet``, unless a keyword argument
    of that name overrides it with a path or a DataFrame. A directory may be partitioned, for example by ``h3_res=``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        **overrides: str | DataFrame,
    ):
        self.spark = spark
        self._folder = folder
        self._elsewhere = _validate_table_names(overrides)
        self._find_tiles: Callable[[DataFrame | None], DataFrame] | None = None

    def replacing(self, **overrides: str | DataFrame) -> "Tables":
        """Return a copy with the given table sources overridden."""
        tables = copy(self)
        tables._elsewhere = self._elsewhere | _validate_table_names(overrides)
        return tables

    def with_tile_source(
        self, find_tiles: Callable[[DataFrame | None], DataFrame]
    ) -> "Tables":
        """Return a copy whose ``tiles`` method delegates to the index lookup ``find_tiles``."""
        tables = copy(self)
        tables._find_tiles = find_tiles
        return tables

    def _source(self, name: str) -> str | DataFrame:
        if name in self._elsewhere:
            return self._elsewhere[name]
        if self._folder is None:
            raise KeyError(f"No location was given for the table {name}.")
        return join_path(self._folder, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        source = self._source(name)
        if isinstance(source, DataFrame):
            return source
        df = self.spark.read.schema(SCHEMAS[name]).parquet(source)
        return (
            df if df.columns == column_names(name) else df.select(*column_names(name))
        )

    def chunks(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the source chunks selected by ``key_filter``, which filters any DataFrame by ``object_key``."""
        return key_filter(self["source_chunks"])

    def tiles(self, regions_df: DataFrame | None = None) -> DataFrame:
        """Return at least the elevation tiles required by the given regions' rasters, or all tiles by default."""
        return self._find_tiles(regions_df) if self._find_tiles else self["dem_tiles"]

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read a table as a file stream, in micro-batches of about ``bytes_per_batch``."""
        source = self._source(name)
        if isinstance(source, DataFrame):
            return source
        if not is_directory(self.spark, source):
            # A file stream requires a directory or a glob, so convert a single file's path to a glob.
            source = f"{escape_glob(source[:-1])}[{source[-1]}]"
            if find_last_match(self.spark, source) is None:
                raise FileNotFoundError(f"There is no table at {self._source(name)}.")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.options(**stream_options(bytes_per_batch)).parquet(source)
