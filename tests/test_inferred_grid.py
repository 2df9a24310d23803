"""Tests for grids of arbitrary spacing and extent, with linear fields and brute-force search as references."""

import math
import random

import numpy as np
import pytest

from ridgecast import cli
from ridgecast.sources.archive import Archive
from tests.native_files import build_netcdf, save
from tests.support import make_cell_id, table, write_tables

NODE_SCHEMA = (
    "model string, init_time timestamp_ntz, step int, lat double, lon double, t2 double"
)


def eastward(lon, origin=0):
    return (lon - origin + 180) % 360 - 180


def linear_field(lat, lon):
    return 3 * lat - 2 * eastward(lon)


def nearest(nodes, lat, lon):
    distances = {
        node: math.hypot(node[0] - lat, eastward(node[1], lon)) for node in nodes
    }
    min_distance = min(distances.values())
    tied_nodes = [
        node for node, distance in distances.items() if distance <= min_distance + 1e-9
    ]
    return min(tied_nodes, key=lambda node: (node[0], eastward(node[1], lon)))


def test_publishes_files_with_different_grid_spacings_in_one_job(spark, tmp_path):
    for hour, spacing in (("00", 0.5), ("06", 0.1)):
        axes = {
            "latitude": 47 - np.arange(11) * spacing,
            "longitude": 8 + np.arange(11) * spacing,
        }
        variables = {
            name: ((name,), np.float32(values), {}) for name, values in axes.items()
        }
        pressure = np.float32(
            900 + np.add.outer(axes["latitude"], 10 * axes["longitude"])
        )
        save(
            tmp_path / f"store/ALPH/20260401{hour}.nc",
            build_netcdf(variables | {"msl": (tuple(axes), pressure, {})}),
        )
    centres = {make_cell_id(8, 0): (46.45, 8.325), make_cell_id(8, 1): (46.52, 10.008)}
    cells = [
        {"h3_index": index, "h3_res": 1, "lat": lat, "lon": lon}
        for index, (lat, lon) in centres.items()
    ]
    tables_dir = write_tables(
        tmp_path, forecast_models=[{}], hex_cells=cells, cell_terrain=[]
    )
    path_args = [
        "--tables",
        tables_dir,
        "--output",
        str(tmp_path),
        "--source-root",
        f"{tmp_path}/store",
    ]
    cli.main(
        [
            "publish",
            "--all",
            "--infer-lattice",
            "--resolutions",
            "1",
            "--terrain",
            "cells",
            *path_args,
        ]
    )
    rows = (
        Archive(spark, str(tmp_path)).read().orderBy("run_hour", "h3_index").collect()
    )
    assert [row.pressure_msl_hpa for row in rows] == pytest.approx(
        [1029.7, 1046.6, 1029.7, 1036.5]
    )
