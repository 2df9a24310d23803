"""Tests for box, region and ingest jobs on synthetic files whose grids are fine, coarse or far from the box."""

import numpy as np
import pytest

from ridgecast import cli
from ridgecast.operators import chunks, cover
from ridgecast.sources.archive import Archive
from tests.native_files import build_netcdf, save
from tests.support import make_cell_id, chunk, create_minimal_tables, write_tables

BOX = {"min_lat": 46.3, "max_lat": 46.7, "min_lon": 8.2, "max_lon": 8.8}
BOX_OPTION = "--box=46.3,46.7,8.2,8.8"
# Run hour -> (north, west, spacing) of an 11x11 grid. The last grid lies far outside the box.
LATTICES = {0: (47, 8, 0.1), 6: (80, 0, 10), 12: (30, 20, 0.5)}


def linear_field(lat, lon):
    return 900 + lat + 2 * lon


def expected_pressure(hour, lat, lon):
    return pytest.approx(
        linear_field(30, 20) if hour == 12 else linear_field(lat, lon), abs=0.051
    )


@pytest.fixture
def run(spark, tmp_path):
    """Write source files with pressure named ``slp`` and return a CLI runner that passes ``--infer-lattice``."""
    for hour, (north, west, spacing) in LATTICES.items():
        axes = {
            "latitude": north - np.arange(11) * spacing,
            "longitude": west + np.arange(11) * spacing,
        }
        variables = {
            name: ((name,), np.float32(values), {}) for name, values in axes.items()
        }
        variables["slp"] = (
            tuple(axes),
            np.float32(linear_field(axes["latitude"][:, None], axes["longitude"])),
            {},
        )
        save(tmp_path / f"store/ALPH/20260401{hour:02}.nc", build_netcdf(variables))
    cells = [{"h3_index": make_cell_id(8, 0), "h3_res": 1, "lat": 46.44, "lon": 8.33}]
    inputs = {
        "forecast_models": [{}],
        "hex_cells": cells,
        "job_regions": [BOX | {"resolutions": [1]}],
    }
    tables_dir = write_tables(
        tmp_path, cell_terrain=[], dem_tiles=[], dem_pixels=[], **inputs
    )
    return lambda *args: cli.main(
        [*args, "--infer-lattice", "--tables", tables_dir, "--output", str(tmp_path)]
    )


def file_source_args(root):
    return "--source-root", f"{root}/store", "--alias", "slp=msl"


def test_publish_boxes_handles_fine_coarse_and_distant_grids(spark, tmp_path, run):
    run(
        "publish-boxes",
        BOX_OPTION,
        "--resolutions",
        "5",
        "--step",
        "0.1",
        *file_source_args(tmp_path),
    )
    rows = cover.with_centres(
        Archive(spark, str(tmp_path)).read().filter("h3_res = 5")
    ).collect()
    assert len(rows) == len(LATTICES) * len({row.h3_index for row in rows}) > 0
    assert [row.pressure_msl_hpa for row in rows] == [
        expected_pressure(row.run_hour, row.lat, row.lon) for row in rows
    ]


@pytest.mark.parametrize(
    "job",
    [
        ("publish-regions",),
        ("publish-grid", BOX_OPTION, "--resolutions", "1", "--terrain", "cells"),
    ],
)
def test_ingested_runs_preserve_native_grids(spark, tmp_path, run, job):
    run("ingest", *file_source_args(tmp_path))
    run(*job, "--table", f"forecast_grid={tmp_path}/grid")
    rows = Archive(spark, str(tmp_path)).read().orderBy("run_hour").collect()
    assert [row.pressure_msl_hpa for row in rows] == [
        expected_pressure(hour, 46.44, 8.33) for hour in LATTICES
    ]


def test_clips_file_only_when_all_steps_cover_box(spark):
    def make_chunk(hour, step, lon0):
        grid_spec = {"lat0": 30, "lon0": lon0, "dlat": 1, "dlon": 1, "ny": 40, "nx": 40}
        return chunk(
            f"ALPH/20260401{hour}.nc", values=[280] * 1600, step=step, **grid_spec
        )

    source_chunks = [
        make_chunk("00", 0, -10),
        make_chunk("00", 1, -10),
        make_chunk("06", 0, -10),
        make_chunk("06", 1, 10),
    ]
    tables = create_minimal_tables(
        spark, source_chunks=source_chunks, job_regions=[BOX]
    )
    source_chunks = tables["source_chunks"]
    models_df = tables["forecast_models"]
    files_df = chunks.accepted(chunks.get_file_statuses(source_chunks, models_df))
    nodes_df = chunks.to_own_lattices(
        source_chunks, files_df, models_df, boxes=tables["job_regions"]
    )
    counts_df = nodes_df.selectExpr("hour(init_time) AS hour").groupBy("hour").count()
    assert dict(counts_df.collect()) == {0: 2 * 8 * 8, 6: 2 * 40 * 40}
