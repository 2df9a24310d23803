"""Tests for in-place partition compaction and recovery from interrupted file swaps."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs

from ridgecast.plans import compaction
from ridgecast.sources.archive import Archive
from tests.support import at_hour, collect_by_key, get_data_file_mtimes


def save(directory, name, h3_indexes, measure="temperature_2m_c"):
    directory.mkdir(parents=True, exist_ok=True)
    columns = {
        "h3_index": h3_indexes,
        "valid_time": [at_hour(0)] * len(h3_indexes),
        measure: np.float32(h3_indexes),
    }
    pq.write_table(pa.table(columns), directory / f"{name}.parquet")


def partition(root, hour):
    return root / f"weather/model=Al pha/date=2026-04-01/hour={hour}/h3_res=5"


def test_compacts_eligible_partitions_into_one_sorted_file_and_skips_others(
    spark, tmp_path
):
    save(partition(tmp_path, 0), "part-00000", [3, 1])
    save(partition(tmp_path, 0), "part-00001", [2], "pressure_msl_hpa")
    save(partition(tmp_path, 6), "data", [7, 8])
    save(partition(tmp_path, 12), "data", [4, 5, 6])
    save(partition(tmp_path, 12), "part-00001", [5, 9])
    save(partition(tmp_path, 18), "part-00000", [10], "area_km2")
    save(tmp_path / "weather", "catalog", [0])
    archive = Archive(spark, str(tmp_path))
    mtimes_before = get_data_file_mtimes(tmp_path)

    assert {
        row.run_hour: row.files for row in compaction.compact(archive).collect()
    } == {0: 2, 12: 2}
    rows = collect_by_key(archive.read_located().filter("run_hour < 18"), "h3_index")
    assert {row.file_name for row in rows.values()} == {"data.parquet"}
    assert [(rows[n].run_hour, rows[n].file_row) for n in (1, 2, 3, 5, 9)] == [
        (0, 0),
        (0, 1),
        (0, 2),
        (12, 1),
        (12, 3),
    ]
    measures = [
        pq.read_schema(partition(tmp_path, hour) / "data.parquet").names[2:]
        for hour in (0, 12)
    ]
    assert measures == [["temperature_2m_c", "pressure_msl_hpa"], ["temperature_2m_c"]]
    mtimes_after = get_data_file_mtimes(tmp_path)
    assert len(mtimes_before.items() & mtimes_after.items()) == 3
    assert len(list(tmp_path.glob("_superseded/**/*.parquet"))) == 4

    assert compaction.compact(archive).isEmpty()
    assert get_data_file_mtimes(tmp_path) == mtimes_after


@pytest.mark.parametrize("names", [["part-0", "part-1"], ["data", "part-1"]])
@pytest.mark.parametrize("moves", range(3))
def test_interrupted_file_swap_loses_no_rows(tmp_path, monkeypatch, names, moves):
    partition_dir = tmp_path / "partition"
    staging_dir = tmp_path / "staged"
    original_move = compaction.move_file
    move_counter = count()
    for i, name in enumerate(names):
        save(partition_dir, name, [i])
    save(staging_dir, "new", [0, 1])
    swap_args = (
        fs.LocalFileSystem(),
        str(partition_dir),
        str(staging_dir),
        str(tmp_path / "attic"),
        [f"{n}.parquet" for n in names],
    )

    def failing_move(*args):
        if next(move_counter) == moves:
            raise OSError("stopped")
        original_move(*args)

    monkeypatch.setattr(compaction, "move_file", failing_move)
    with pytest.raises(OSError, match="stopped"):
        compaction.swap_files(*swap_args)
    assert set(pq.read_table(partition_dir)["h3_index"].to_pylist()) == {0, 1}
    compaction.swap_files(*swap_args)
    assert [path.name for path in partition_dir.iterdir()] == ["data.parquet"]
    assert pq.read_table(partition_dir)["h3_index"].to_pylist() == [0, 1]
