"""Tests for reading an archive that mixes legacy and current schemas."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridgecast.sources.archive import Archive
from ridgecast.sources.generations import ArchiveGenerations
from tests.support import get_data_file_mtimes

CELL = 0x85283473FFFFFFF


def save(root, relative_path, **columns):
    (path := root / "weather" / relative_path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_detects_schema_per_file_without_modifying_files(spark, tmp_path):
    mixed_partition = "model=A %25 b/date=2026-04-01/hour=6/h3_res=5"
    legacy_partition = "model=Beta/date=2030-01-01/hour=0/h3_res=5"
    save(
        tmp_path,
        f"{mixed_partition}/legacy.parquet",
        h3_index=[CELL],
        pressure_msl_hpa=np.float32([math.nan]),
    )
    hex_ids = [" 85283473FFFFFFF", " 85283473FFFFFFF", "8528", None]
    save(
        tmp_path,
        f"{mixed_partition}/current.parquet",
        h3_index=hex_ids,
        temperature_2m_C=np.float32([1.25, 1.25, 2, 3]),
    )
    save(
        tmp_path,
        f"{legacy_partition}/data.parquet",
        lat=np.float32([1]),
        H3_INDEX=[f"{CELL:x}"],
    )
    save(tmp_path, f"{legacy_partition}/notes.parquet", note=["no forecast"])
    save(tmp_path, "catalog.parquet", h3_index=[1.5])
    mtimes_before = get_data_file_mtimes(tmp_path)

    archive_df = ArchiveGenerations(Archive(spark, str(tmp_path))).read()
    actual_df = archive_df.select(
        "model", "origin", "h3_index", "id_text", "temperature_2m_c", "pressure_msl_hpa"
    )
    assert actual_df.orderBy("model", "origin", "temperature_2m_c").collect() == [
        ("A % b", "current", CELL, None, None, None),
        *[("A % b", "legacy", CELL, hex_ids[0], 1.25, None)] * 2,
        ("A % b", "legacy", None, "8528", 2, None),
        ("A % b", "legacy", None, None, 3, None),
        ("Beta", "legacy", CELL, f"{CELL:x}", None, None),
    ]
    assert archive_df.filter(f"h3_index = {CELL} AND run_hour = 6").count() == 3
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_handles_empty_archive_and_unreadable_file(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    partition = "model=A/date=2026-04-01/hour=6/h3_res=5"
    assert ArchiveGenerations(archive).read().isEmpty()
    save(tmp_path, f"{partition}/good.parquet", h3_index=[CELL])
    (tmp_path / "weather" / partition / "torn.parquet").write_text(
        "deliberately damaged for this test"
    )
    with pytest.raises(ValueError, match="torn.parquet"):
        ArchiveGenerations(archive)
    assert [
        row.h3_index
        for row in ArchiveGenerations(archive, allow_unreadable=True).read().collect()
    ] == [CELL]
