"""Tests for the partition-local rollup, which avoids a shuffle at each level."""

from itertools import pairwise

import pyarrow.parquet as pq

from ridgecast.operators import cells
from ridgecast.plans.rollup import write_rollup_levels
from ridgecast.session import checkpoint
from ridgecast.sources import cell_ranges
from ridgecast.sources.archive import Archive
from tests.support import get_data_file_mtimes


def create_forecast_df(cells_df):
    run_exprs = (
        "'Alpha' AS model",
        "DATE '2026-04-01' AS run_date",
        "0 AS run_hour",
        "TIMESTAMP_NTZ '2026' AS valid_time",
    )
    return checkpoint(
        cells_df.selectExpr(
            "*", *run_exprs, "float(hash(h3_index) % 300 / 10) AS temperature_2m_c"
        ).repartition(5)
    )


def test_rollup_writes_non_overlapping_files_at_every_level(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cell_ranges, "CELLS_PER_FILE", 1000)
    write_rollup_levels(
        create_forecast_df(cells.generate_all_cells(spark, [4])),
        Archive(spark, str(tmp_path)),
    )
    for res in (3, 2, 1):
        file_mtimes = get_data_file_mtimes(tmp_path, f"**/h3_res={res}")
        ids_per_file = sorted(
            pq.ParquetFile(tmp_path / path).read()["h3_index"].to_pylist()
            for path in file_mtimes
        )
        assert (
            len(ids_per_file) == 8 and sum(map(len, ids_per_file)) == 2 + 120 * 7**res
        )
        assert all(
            previous[-1] < current[0] for previous, current in pairwise(ids_per_file)
        )
