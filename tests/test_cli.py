"""End-to-end CLI tests, from raw file ingestion to catalog generation."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridgecast import cli
from ridgecast.plans import monitoring
from ridgecast.sources.archive import Archive
from tests.native_files import build_geotiff, build_netcdf, save
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    run_reference_sql,
    write_tables,
)


def build_forecast_file(kelvin: float) -> bytes:
    axes = {"latitude": 48 - np.arange(13) / 4, "longitude": 7 + np.arange(13) / 4}
    variables = {name: ((name,), values, {}) for name, values in axes.items()}
    return build_netcdf(
        variables
        | {"t2": (("time", *axes), np.full((2, 13, 13), kelvin, np.float32), {})}
    )


def test_pipeline_from_raw_files_to_catalog(spark, tmp_path, capsys):
    tables_dir = tmp_path / "tables"
    source_root = tmp_path / "store"
    lake_root = tmp_path / "lake"
    region = {"min_lat": 46.3, "max_lat": 46.7, "min_lon": 8.3, "max_lon": 8.7}
    write_tables(tables_dir, forecast_models=[{}], job_regions=[region])
    save(
        tmp_path / "dem/primary/a.tif",
        build_geotiff(
            np.tile(np.arange(65, dtype=np.int16) * 50, (65, 1)), 47, 8, 1 / 64
        ),
    )
    keys = [
        f"ALPH/2026/0401/ALPH_20260401{hour}_f000_f240_06.nc"
        for hour in ("00", "06", "12")
    ]

    def run_cli(*args, output=lake_root):
        return cli.main(
            [*map(str, args), "--tables", str(tables_dir), "--output", str(output)]
        )

    def run_cli_with_source(*args):
        return run_cli(*args, "--source-root", source_root, "--prefix", "v1")

    run_cli("cells", output=tables_dir / "hex_cells.parquet")
    run_cli(
        "cell-terrain",
        "--elevation-root",
        tmp_path / "dem",
        output=tables_dir / "cell_terrain.parquet",
    )
    save(source_root / keys[0], build_forecast_file(273.15))
    run_cli_with_source("watch", "publish")
    save(source_root / keys[1], build_forecast_file(279.15))
    save(source_root / keys[2], build_forecast_file(285.15))
    run_cli_with_source("publish")

    as_of_args = ("--as-of", "2026-04-02")
    assert (
        run_cli_with_source("gaps", *as_of_args),
        capsys.readouterr().out.split(),
    ) == (0, [keys[1]])
    run_cli_with_source("backfill", *as_of_args)
    assert run_cli_with_source("gaps", *as_of_args) == cli.EXIT_NOTHING_TO_DO
    site_args = (
        "--bucket",
        "b",
        "--store-host",
        "s.example",
        "--proxy-host",
        "p.example",
    )
    assert run_cli_with_source("catalog", *as_of_args, *site_args) == 0

    assert (
        monitoring.read_catalog(spark, str(lake_root / "v1"))
        .where("size_bytes > 0")
        .count()
        == 3
    )
    finest_pdf = (
        Archive(spark, str(lake_root), "v1")
        .read()
        .where("h3_res = 5")
        .toArrow()
        .to_pandas()
    )
    temperature_by_run = finest_pdf.groupby("run_hour").temperature_2m_c
    assert temperature_by_run.mean().to_dict() == pytest.approx(
        {0: 0, 6: 6, 12: 12}, abs=0.05
    )
    assert (temperature_by_run.std() > 1).all()


def test_publishes_box_from_raw_files_and_compacts_partitions(spark, tmp_path):
    tables_dir = write_tables(tmp_path, forecast_models=[{}])
    lake_root = tmp_path / "lake"
    key = "ALPH/2026040100.nc"
    save(
        tmp_path / "dem/primary/a.tif",
        build_geotiff(
            np.tile(np.arange(65, dtype=np.int16) * 50, (65, 1)), 47, 8, 1 / 64
        ),
    )
    save(tmp_path / "store" / key, build_forecast_file(283.15))
    path_args = ["--tables", tables_dir, "--output", str(lake_root)]
    source_args = [
        "--source-root",
        f"{tmp_path}/store",
        "--elevation-root",
        f"{tmp_path}/dem",
        "--source-file",
        key,
    ]
    cli.main(
        [
            "publish-boxes",
            "--box=46.5,46.55,8.5,8.55",
            "--resolutions",
            "8",
            *source_args,
            *path_args,
        ]
    )
    cli.main(["compact", "--regions", *path_args])

    run_prefix = "weather/model=Alpha/date=2026-04-01/hour=0"
    assert sorted(get_data_file_mtimes(lake_root)) == [
        f"{run_prefix}/h3_res={res}/data.parquet" for res in range(1, 9)
    ]
    finest_pdf = (
        pq.ParquetFile(lake_root / run_prefix / "h3_res=8/data.parquet")
        .read()
        .to_pandas()
    )
    assert set(finest_pdf.region_id) == {0}
    assert (
        finest_pdf.temperature_2m_c.mean() == pytest.approx(10, abs=0.1)
        and finest_pdf.temperature_2m_c.std() > 0.2
    )


def test_malformed_box_exits_before_spark_starts():
    with pytest.raises(SystemExit):
        cli.main(["publish", "--tables", "in", "--output", "out", "--box", "1,2,3"])


def test_upgrade_migrates_legacy_archive(spark, tmp_path):
    partition_dir = tmp_path / "old/weather/model=Alpha/date=2026-03-01/hour=6/h3_res=5"
    partition_dir.mkdir(parents=True)
    legacy_data = {
        "h3_index": ["85283473fffffff"],
        "temperature_2m_c": np.float32([1.26]),
        "area_km2": np.float32([265]),
    }
    pq.write_table(pa.table(legacy_data), partition_dir / "data.parquet")
    cli.main(
        [
            "upgrade",
            "--tables",
            "unused",
            "--legacy-root",
            str(tmp_path / "old"),
            "--output",
            str(tmp_path),
        ]
    )
    (row,) = Archive(spark, str(tmp_path)).read().collect()
    assert (row.run_hour, row.h3_index, row.temperature_2m_c) == (
        6,
        0x85283473FFFFFFF,
        pytest.approx(1.3),
    )


def test_query_writes_result_to_new_directory(spark, small_data_dir, tmp_path):
    cli.main(
        [
            "query",
            "daily_mean",
            "--tables",
            small_data_dir,
            "--output",
            str(tmp_path / "means"),
        ]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "means"),
        run_reference_sql("daily_mean", small_data_dir),
    )
