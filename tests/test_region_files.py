"""Tests for file-level region commits: reruns, concurrent writers and job failures."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from ridgecast.schema import PUBLISHED_RUN_KEY
from ridgecast.sources.folders import try_acquire_lock
from ridgecast.sources.tables import SCHEMAS
from tests.support import make_cell_id, get_data_file_mtimes, table

ROWS = f"region_id bigint, {SCHEMAS['published_forecast']}"


def publish(dataset, region_ids, temperature, first_region_cell_count=1):
    spark = dataset.archive.spark
    rows = [
        {
            "model": "Fern wisp's: 2%",
            "region_id": region_id,
            "h3_index": make_cell_id(8, i),
            "temperature_2m_c": temperature,
        }
        for region_id in region_ids
        for i in range(first_region_cell_count if region_id == region_ids[0] else 1)
    ]
    rows = table(spark, ROWS, rows)
    return dataset.replace(rows, rows.select(*PUBLISHED_RUN_KEY), rows)


def read_file_contents(root):
    """Return the (region_id, temperature) pairs in each file, read with a plain Parquet reader."""
    rows_by_file = {
        name: pq.ParquetFile(root / name).read().to_pylist()
        for name in get_data_file_mtimes(root)
    }
    return {
        name: [(row["region_id"], row["temperature_2m_c"]) for row in rows]
        for name, rows in rows_by_file.items()
    }


def stored(root):
    return sorted(row for rows in read_file_contents(root).values() for row in rows)


def inject_before_first_call(action, target, method_name):
    """Run ``action`` just before the first call to a method to simulate a concurrent job."""
    original_method = getattr(target, method_name)

    def wrapper(*args):
        setattr(target, method_name, original_method)
        action()
        return original_method(*args)

    setattr(target, method_name, wrapper)


def test_exactly_one_concurrent_job_acquires_lock(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        acquired = list(
            pool.map(
                lambda job_id: try_acquire_lock(
                    spark, f"{tmp_path}/{job_id // 8}", str(job_id)
                ),
                range(40),
            )
        )
    assert [sum(acquired[start : start + 8]) for start in range(0, 40, 8)] == [1] * 5
