"""Helpers for building small test tables and comparing results."""

import os
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgecast.queries import build_sql
from ridgecast.sources.tables import SCHEMAS, Tables

RUN_TIME = datetime(2026, 4, 1)

_DEFAULTS = {
    "model": "Alpha",
    "code": "ALPH",
    "interval_hours": 6,
    "skip_vars": [],
    "init_time": RUN_TIME,
    "modified": RUN_TIME,
    "valid_time": RUN_TIME,
    "run_date": date(2026, 4, 1),
    "run_hour": 0,
    "step": 0,
    "h3_res": 5,
    "region_id": 1,
    "size_bytes": 1,
    "provider": "primary",
    "dlat": 0.25,
    "dlon": 0.25,
}


def at_hour(hours: float) -> datetime:
    return RUN_TIME + timedelta(hours=hours)


def make_cell_id(base_cell: int, *digits: int) -> int:
    """Build an H3 index from a base cell and one child digit per resolution."""
    return (
        1 << 59
        | len(digits) << 52
        | base_cell << 45
        | int("".join(map(str, digits)).ljust(15, "7"), 8)
    )


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table for an input table name or DDL schema. Omitted columns use ``_DEFAULTS`` or null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(name, name)))
    return pa.Table.from_pylist([_DEFAULTS | row for row in rows], schema)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(name, rows), SCHEMAS.get(name, name)
    )


def chunk(key: str, name: str = "t2", values=(280,) * 4, **fields) -> dict:
    """Build a source chunk row of 2x2 grid nodes, with its origin at latitude and longitude 0 by default."""
    return {
        "object_key": key,
        "var_name": name,
        "lat0": 0,
        "lon0": 0,
        "ny": 2,
        "nx": 2,
        "node_values": values,
    } | fields


def create_minimal_tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """Create input tables that default to two models and one sea cell (no terrain)."""
    rows = {
        "forecast_models": [
            {},
            {"model": "Beta", "code": "BETA", "skip_vars": ["q", "apcp", "w", None]},
        ],
        "hex_cells": [
            {"h3_index": make_cell_id(8, 0, 0), "h3_res": 2, "lat": 0.1, "lon": 0.1}
        ],
        "cell_terrain": [],
    } | rows
    return Tables(
        spark,
        **{name: table(spark, name, table_rows) for name, table_rows in rows.items()},
    )


def collect_by_key(rows: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    collected = rows.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in collected
    }
    assert len(rows_by_key) == len(collected)
    return rows_by_key


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in ``data_dir``."""
    return run_sql(build_sql(name), str(data_dir))


def _sort_table(rows: pa.Table) -> pa.Table:
    sort_fields = [field for field in rows.schema if not pa.types.is_nested(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return rows.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert row equality, ignoring order. Doubles have a 1e-9 tolerance; floats are rounded, so must match exactly."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name, left, right in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        assert left.is_null().equals(right.is_null()), f"{name} has nulls in other rows"
        if pa.types.is_floating(left.type):
            assert left.type == right.type, name
            tolerance = 1e-9 if left.type == pa.float64() else 0
            left = left.drop_null().to_numpy()
            right = right.drop_null().to_numpy()
            np.testing.assert_allclose(
                left, right, tolerance, tolerance, equal_nan=False, err_msg=name
            )
        else:
            assert left.equals(right.cast(left.type)), f"{name} differs"


def write_tables(folder: Path, **rows: list[dict] | pa.Table) -> str:
    """Append one Parquet part file to each named table under ``folder``."""
    for name, data in rows.items():
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        data = create_arrow_table(name, data) if isinstance(data, list) else data
        pq.write_table(data, path / f"part-{len(os.listdir(path))}.parquet")
    return str(folder)


def read_sample_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet"))


def get_data_file_mtimes(root: Path, pattern: str = "**") -> dict[str, int]:
    """Return the modification times of a dataset's Parquet files, keyed by relative path."""
    paths = (root / "weather").glob(f"{pattern}/*.parquet")
    return {
        path.relative_to(root).as_posix(): path.stat().st_mtime_ns for path in paths
    }


def get_query_plan(rows: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()
