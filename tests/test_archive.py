"""Tests for archive layout, encodings, partition overwrite, partition pruning and recovery."""

from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridgecast.operators import cells, extracts
from ridgecast.plans import maintenance
from ridgecast.plans import rollup as rollup_job
from ridgecast.queries.publishing import forecast_sink
from ridgecast.schema import MEASURES
from ridgecast.sources.archive import Archive
from ridgecast.sources.cell_ranges import CellRanges
from ridgecast.sources.documents import load_document, save_document
from tests.support import (
    assert_same_rows,
    at_hour,
    collect_by_key,
    make_cell_id,
    get_data_file_mtimes,
    get_query_plan,
    run_reference_sql,
    table,
)


def forecast(spark, *rows):
    rows = [
        {"h3_index": make_cell_id(8, *[0] * row.get("h3_res", 5))} | row for row in rows
    ]
    return table(spark, "published_forecast", rows)


def read_temperatures(archive):
    return {
        res: row.temperature_2m_c
        for res, row in collect_by_key(archive.read(), "h3_res").items()
    }


def test_sink_writes_sorted_compressed_files_and_returns_partition_stats(
    spark, small_data_dir, tmp_path
):
    partition_stats = forecast_sink(
        spark, small_data_dir, f"{tmp_path}/", prefix="/lake//v1/"
    ).toArrow()
    assert_same_rows(
        partition_stats.drop_columns(["files", "compressed_bytes"]),
        run_reference_sql("partition_extents", small_data_dir),
    )
    for partition in partition_stats.to_pylist():
        files = [
            pq.ParquetFile(path)
            for path in (tmp_path / "lake/v1" / partition["folder"]).glob("*.parquet")
        ]
        row_groups = [
            group for file in files for group in file.metadata.to_dict()["row_groups"]
        ]
        column_chunks = [chunk for group in row_groups for chunk in group["columns"]]
        assert len(files) == partition["files"]
        assert (
            sum(chunk["total_compressed_size"] for chunk in column_chunks)
            == partition["compressed_bytes"]
        )
        assert {chunk["compression"] for chunk in column_chunks} == {"ZSTD"}
        assert not any(
            "PLAIN_DICTIONARY" in chunk["encodings"] for chunk in column_chunks
        )
        for rows in (file.read() for file in files):
            assert rows.column_names == ["h3_index", "valid_time", *MEASURES]
            assert rows == rows.sort_by(
                [("h3_index", "ascending"), ("valid_time", "ascending")]
            )


@pytest.mark.parametrize("one_file", [False, True])
def test_large_partition_is_split_by_cell_range_unless_one_file_is_set(
    spark, tmp_path, one_file
):
    df = cells.generate_all_cells(spark, [5]).selectExpr(
        "*",
        "'Alpha' AS model",
        "DATE '2026-04-01' AS run_date",
        "0 AS run_hour",
        "TIMESTAMP_NTZ '2026' AS valid_time",
    )
    Archive(spark, str(tmp_path), one_file=one_file).replace(df)
    footers = [
        pq.read_metadata(tmp_path / path).to_dict()
        for path in sorted(get_data_file_mtimes(tmp_path))
    ]
    row_groups = [group for footer in footers for group in footer["row_groups"]]
    bounds = [
        group["columns"][0]["statistics"][stat]
        for group in row_groups
        for stat in ("min", "max")
    ]
    assert (len(footers) == 1) == one_file
    assert bounds == sorted(bounds)
    assert max(group["num_rows"] for group in row_groups) <= 1_000_000


def test_precomputed_cell_ranges_produce_balanced_non_overlapping_files(
    spark, tmp_path
):
    df = cells.generate_all_cells(spark, [4]).selectExpr(
        "*",
        "'Alpha' AS model",
        "DATE '2026-04-01' AS run_date",
        "0 AS run_hour",
        "TIMESTAMP_NTZ '2026' AS valid_time",
    )
    archive = Archive(spark, str(tmp_path))
    archive.replace(archive.arranged(df, CellRanges.of(df)), is_arranged=True)
    ids_per_file = sorted(
        pq.ParquetFile(tmp_path / path).read()["h3_index"].to_pylist()
        for path in get_data_file_mtimes(tmp_path)
    )
    assert len(ids_per_file) == 4 and max(map(len, ids_per_file)) < 1.01 * min(
        map(len, ids_per_file)
    )
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(ids_per_file)
    )


def test_filtered_read_lists_only_matching_dates_and_opens_only_matching_files(
    spark, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    archive.replace(
        forecast(
            spark,
            {"temperature_2m_c": 1},
            {"model": "Beta"},
            {"run_date": date(2020, 1, 1)},
        )
    )
    for path in get_data_file_mtimes(tmp_path, "model=Beta/**"):
        (tmp_path / path).write_text("deliberately damaged for this test")
    partitions_df = forecast(
        spark, {}, *({"model": f"Member{n}"} for n in range(2000))
    ).select("model", "run_date")
    df = archive.read(partitions_df)
    assert [row.temperature_2m_c for row in df.collect()] == [1]
    assert len(df.inputFiles()) == 2 and "Member" not in get_query_plan(df)


def test_replace_fully_overwrites_only_affected_partitions(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.replace(
        forecast(
            spark, {}, {"valid_time": at_hour(6)}, {"h3_res": 4, "temperature_2m_c": 4}
        )
    )
    original_mtimes = get_data_file_mtimes(tmp_path, "**/h3_res=4")
    archive.replace(forecast(spark, {"temperature_2m_c": 5}))
    assert read_temperatures(archive) == {4: 4, 5: 5}
    assert get_data_file_mtimes(tmp_path, "**/h3_res=4") == original_mtimes


def test_read_handles_special_characters_and_ignores_non_data_files(spark, tmp_path):
    models = ["007", "", "a/b=c%20", "two words", "it's"]
    root = tmp_path / "my [lake] 100%"
    archive = Archive(spark, str(root))
    archive.replace(
        forecast(spark, *({"model": model} for model in models)),
        {"007": ("temperature_2m_c",)},
    )
    run_dir = "model=007/date=2026-04-01/hour=0"
    for path in (
        "catalog.parquet",
        f"{run_dir}/h3_res=5/notes.txt",
        f"{run_dir}/h3_res=5/.draft.parquet",
        f"{run_dir}/README",
    ):
        (root / "weather" / path).write_text("not data")
    assert sorted(row.model for row in archive.read().collect()) == sorted(models)
    assert dict(archive.stored_measures().collect()) == dict.fromkeys(models, 22) | {
        "007": 1
    }
    assert archive.read(
        archive.read().select("model", "run_date", "run_hour")
    ).count() == len(models)


@pytest.mark.parametrize("folder", ["hour=0/h3_res=unknown", "hour=0/backup", "old"])
def test_read_ignores_non_partition_directories(spark, tmp_path, folder):
    archive = Archive(spark, str(tmp_path))
    archive.replace(forecast(spark, {"temperature_2m_c": 1}))
    non_partition_dir = tmp_path / "weather/model=Alpha/date=2026-04-01" / folder
    non_partition_dir.mkdir()
    (non_partition_dir / "data.parquet").write_text("not data")
    assert read_temperatures(archive) == {5: 1}


def test_select_partitions_prunes_other_partitions(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    other_partitions = [
        {"model": "Beta"},
        {"h3_res": 4},
        {"run_date": date(2026, 3, 31)},
        {"run_hour": 12},
    ]
    archive.replace(forecast(spark, {"temperature_2m_c": 1}, *other_partitions))
    for path in (
        get_data_file_mtimes(tmp_path).keys()
        - get_data_file_mtimes(tmp_path, "*=Alpha/*-04-01/hour=0/h3_res=5").keys()
    ):
        (tmp_path / path).write_text("deliberately damaged for this test")
    df = extracts.select_partitions(
        archive.read(), "Alpha", 5, date(2026, 4, 1), date(2026, 4, 2), hour=0
    )
    assert [row.temperature_2m_c for row in df.collect()] == [1]
    assert "pressure_msl_hpa" not in get_query_plan(df)


def test_empty_archive_returns_no_rows(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.replace(forecast(spark))
    rollup_job.complete_rollup(archive)
    assert archive.read().isEmpty() and archive.describe().isEmpty()


def test_resumed_rollup_skips_completed_levels_and_recomputes_stale_levels(
    spark, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    archive.replace(
        forecast(spark, *({"h3_res": res, "temperature_2m_c": res} for res in range(4)))
    )
    rollup_job.advance_rollup(archive, levels=1)
    assert read_temperatures(archive) == {3: 3, 2: 3, 1: 1, 0: 0}

    completed_mtimes = get_data_file_mtimes(tmp_path, "**/h3_res=[023]")
    rollup_job.complete_rollup(archive)
    assert read_temperatures(archive) == {3: 3, 2: 3, 1: 3, 0: 0}
    assert get_data_file_mtimes(tmp_path, "**/h3_res=[023]") == completed_mtimes

    archive.replace(forecast(spark, {"h3_res": 3, "temperature_2m_c": 9}))
    rollup_job.advance_rollup(archive)
    assert read_temperatures(archive) == {3: 9, 2: 9, 1: 9, 0: 0}


def test_resumed_rollup_inherits_measure_columns_from_finest_resolution(
    spark, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    archive.replace(forecast(spark, {"h3_res": 2}), {"Alpha": ("pressure_msl_hpa",)})
    rollup_job.advance_rollup(archive)
    assert [
        pq.read_schema(tmp_path / path).names[2:]
        for path in get_data_file_mtimes(tmp_path)
    ] == [["pressure_msl_hpa"]] * 2


def test_rollup_reports_row_counts_per_level(spark, tmp_path):
    df = forecast(
        spark,
        {"h3_res": 3},
        {"h3_res": 2},
        {"h3_res": 2, "run_hour": 6},
        {"h3_res": 1, "run_hour": 12},
    )
    archive = Archive(spark, str(tmp_path))
    archive.replace(df)
    counts_df, written_df = rollup_job.roll_up(df, archive)
    assert dict(counts_df.collect()) == {2: 1, 1: 2}
    assert set(collect_by_key(written_df, "run_hour", "h3_res")) == {
        (0, 2),
        (0, 1),
        (6, 1),
    }


def test_invalid_legacy_rows_are_quarantined_unchanged(spark, tmp_path):
    hex_ids = [
        "85283473FFFFFFF",
        " 085283473fffffff",
        "0x85283473fffffff",
        "85283473ffffff",
        "",
        None,
    ]
    legacy_df = table(
        spark,
        "legacy_forecast",
        [{"h3_index": hex_id, "temperature_2m_c": -2.25} for hex_id in hex_ids],
    )
    archive, invalid_df, _ = maintenance.upgrade_legacy(
        legacy_df, Archive(spark, str(tmp_path))
    )
    assert read_temperatures(archive) == {5: pytest.approx(-2.3)}
    assert {row[:3] for row in invalid_df.collect()} == {
        (hex_id, at_hour(0), -2.25) for hex_id in hex_ids[2:]
    }


def test_serving_table_handles_late_duplicate_and_failed_batches(spark, tmp_path):
    serving_table = maintenance.ServingTable(spark, str(tmp_path))
    newer_df = forecast(spark, {"run_hour": 12, "valid_time": at_hour(24)})
    older_df = forecast(
        spark,
        *({"valid_time": at_hour(hours), "temperature_2m_c": 1} for hours in (0, 24)),
    )
    for batch_df in (
        newer_df,
        older_df,
        newer_df,
        newer_df.withColumn("temperature_2m_c", F.expr("float(7)")),
    ):
        serving_table.deliver(batch_df)
    with pytest.raises(Exception, match="lost"):
        serving_table.deliver(
            older_df.repartition(2).withColumn(
                "temperature_2m_c", F.expr("float(raise_error('lost'))")
            )
        )
    stored = {
        time: row[4:6]
        for time, row in collect_by_key(serving_table.read(), "valid_time").items()
    }
    assert stored == {at_hour(0): (at_hour(0), 1), at_hour(24): (at_hour(12), None)}
    assert len(list(tmp_path.glob("data/*/period=2026-04-01"))) == 1


def test_load_document_finds_latest_version_across_directories(spark, tmp_path):
    assert load_document(spark, str(tmp_path)) == {"version": 0}
    save_document(spark, str(tmp_path), {}, after=998)
    save_document(spark, str(tmp_path), {"name": "last"})
    (tmp_path / "000/002").mkdir()
    assert load_document(spark, str(tmp_path)) == {"name": "last", "version": 1000}
