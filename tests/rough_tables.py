"""Generate a dirty copy of the sample tables with synthetic edge-case rows.

Keys that are unique in real data stay unique, and rows that share a key remain exact duplicates.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from ridgecast.schema import MEASURES, TERRAIN_FIELDS, VARIABLES
from ridgecast.sources.tables import SCHEMAS
from tests.support import make_cell_id, read_sample_table, write_tables

_EDGE_CASE_NUMBERS = (None, math.nan, 0.0, -0.0)
_FLOAT_COLUMNS = {
    "forecast_grid": VARIABLES,
    "cell_terrain": TERRAIN_FIELDS,
    "dem_pixels": ["elev"],
    "published_forecast": MEASURES,
    "legacy_forecast": MEASURES,
}
_ARRAY_COLUMNS = {
    "source_chunks": "node_values",
    "dem_tiles": "posts",
    "output_listing": "row_group_bytes",
}
_TABLES_ALLOWING_DUPLICATES = (
    "source_listing",
    "output_listing",
    "source_chunks",
    "forecast_grid",
    "dem_pixels",
    "legacy_forecast",
)
_MODEL_RENAMES = {"Fernwisp": "Fern wisp's: 2%", "Quillgale": "007"}

_EDGE_CASE_BOXES = [
    ((-85, 85, -175, 175), [4, None, 0], None),
    ((30, 45, -3, 90), [3], True),
    ((89.5, 95, -180, 180), [None], False),
    ((37.75, 37.75, 0, 0), [0, 1, 5], False),
    ((37.5, 38, -0.5, 0.5), [-1, 16], False),
    ((37.5, 38, -0.5, 0.5), [8, 5], False),
    ((-16.5, -15.5, 179.5, -179.5), [5], False),
    ((-16.2, -16.1, 179.95, 180), [5], False),
    ((38.05, 38.1, 0.55, 0.6), [7], True),
]
_SOURCE_NAMES = [
    "2026041903_f0_f0_0.nc",
    "x/92026041906_f1_f2_3.nc",
    "2026041924_f0_f0_0.nc",
    "2026041904_f0_f0_0.nc\n",
]
_OUTPUT_PARTITION_PATHS = [
    "hour=03/h3_res=05",
    "hour=3/h3_res=5",
    "hour=24/h3_res=5",
    "hour=4/h3_res=99",
    "hour=4/h3_res=100",
]


def _corrupt_row(table_name: str, row: dict) -> dict:
    rng = random.Random(repr(row))
    row = row | {
        column: rng.choice(_EDGE_CASE_NUMBERS)
        for column in _FLOAT_COLUMNS.get(table_name, ())
        if rng.random() < 0.02
    }
    if (column := _ARRAY_COLUMNS.get(table_name)) and row[column]:
        elements = [None if rng.random() < 0.01 else element for element in row[column]]
        row[column] = rng.choices([elements, elements[1:], [], None], [30, 1, 1, 1])[0]
    if row.get("model") in _MODEL_RENAMES:
        row["model"] = _MODEL_RENAMES[row["model"]]
    if table_name == "forecast_models" and row["model"] == "Altovane_EA":
        row["skip_vars"] = ["u10", None, "t", "T2"]
    if table_name == "published_forecast" and rng.random() < 0.02:
        row["valid_time"] += timedelta(minutes=rng.choice([-90, 180]))
    return row


def _get_edge_case_rows(table_name: str) -> list[dict]:
    late_arrival = {"modified": datetime(2026, 4, 20, 1, 2, 3, 456789)}
    box_columns = ("min_lat", "max_lat", "min_lon", "max_lon")
    centres = {
        make_cell_id(4, 0, 0, 0, 0, 0): (90, 180),
        make_cell_id(4, 0, 0, 0, 0, 2): (37.875, -0.125),
        make_cell_id(4): (-90, -180),
    }
    return {
        "job_regions": [
            dict(
                zip(box_columns, box),
                region_id=-index,
                resolutions=resolutions,
                force_raster=force_raster,
            )
            for index, (box, resolutions, force_raster) in enumerate(_EDGE_CASE_BOXES)
        ],
        "hex_cells": [
            {"h3_index": cell_id, "h3_res": cell_id >> 52 & 15, "lat": y, "lon": x}
            for cell_id, (y, x) in centres.items()
        ],
        "cell_terrain": [
            {"h3_index": make_cell_id(4), "h3_res": 0, "elev": 99},
            {"h3_index": make_cell_id(9, 1), "h3_res": 1},
        ],
        "source_listing": [
            late_arrival | {"object_key": f"ALTO_v100_GAN/{filename}"}
            for filename in _SOURCE_NAMES
        ],
        "output_listing": [
            late_arrival
            | {
                "object_key": f"{prefix}/model=Altovane_GA/date=2026-04-19/{partition_path}/é.parquet",
                "row_group_bytes": [],
            }
            for prefix in ("weather", "stormyweather")
            for partition_path in _OUTPUT_PARTITION_PATHS
        ],
    }.get(table_name, [])


def write_dirty_tables(data_dir: str, output_dir: Path) -> str:
    """Write the dirty tables. Where duplicates are allowed, a third of the rows are copies of a single row."""
    for table_name in SCHEMAS:
        rows = [
            _corrupt_row(table_name, row)
            for row in read_sample_table(data_dir, table_name).to_pylist()
        ] + _get_edge_case_rows(table_name)
        rows += (
            rows[:1] * (len(rows) // 2)
            if table_name in _TABLES_ALLOWING_DUPLICATES
            else []
        )
        random.Random(0).shuffle(rows)
        for batch in (rows[::2], rows[1::2]):
            write_tables(output_dir, **{table_name: batch})
    return str(output_dir)
