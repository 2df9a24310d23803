"""Streams must reach the batch result whatever the order of arrival, and across stops."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from ridgecast.plans.request import Request
from ridgecast.queries import streams
from ridgecast.sources.archive import Archive
from ridgecast.sources.tables import SCHEMAS, Tables
from ridgecast.streaming.arrivals import ArrivalDetector
from ridgecast.streaming.grid_landing import GridLanding
from ridgecast.streaming.publisher import RunPublisher
from ridgecast.streaming.run_status import RunStatus
from ridgecast.streaming.shear_alerts import ShearAlerts
from tests.support import (
    assert_same_rows,
    make_cell_id,
    get_data_file_mtimes,
    read_sample_table,
    run_reference_sql,
    write_tables,
)


def stop_after(action):
    def stopping(*args, **keywords):
        action(*args, **keywords)
        raise RuntimeError("stopped")

    return stopping


@pytest.mark.parametrize(
    ("query", "job", "followed"),
    [
        (streams.stream_last_seen, ArrivalDetector, ["source_listing"]),
        (streams.stream_gap_status, RunStatus, ["source_listing", "output_listing"]),
        (streams.stream_grid_landing, GridLanding, ["forecast_grid"]),
        (streams.stream_shear_alerts, ShearAlerts, ["published_forecast"]),
    ],
)
def test_shuffled_arrivals_and_a_replayed_batch(
    spark, data_dir, tmp_path, monkeypatch, query, job, followed
):
    inputs = tmp_path / "in"
    output = str(tmp_path / "out")
    write_tables(
        inputs,
        **{
            name: read_sample_table(data_dir, name)
            for name in SCHEMAS
            if name not in followed
        },
    )

    def deliver(third):
        for name in followed:
            rows = read_sample_table(data_dir, name)
            write_tables(
                inputs,
                **{
                    name: rows.take(
                        np.random.default_rng(7).permutation(len(rows))[third::3]
                    )
                },
            )
        return query(spark, str(inputs), output)

    deliver(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(job, "absorb", stop_after(job.absorb))
        deliver(1)
    assert_same_rows(deliver(2), run_reference_sql(query.__name__, data_dir))
    if job is ArrivalDetector:
        logged = [row.object_key for row in job(spark, output).trigger_log().collect()]
        assert sorted(logged) == sorted(
            set(run_reference_sql("source_files", data_dir)["object_key"].to_pylist())
        )


def test_the_publisher_keeps_the_greatest_file_of_a_run(spark, tmp_path, monkeypatch):
    keys = {
        hours: f"ALPH/A_2026040100_f000_f{hours}_06.nc"
        for hours in (100, 200, 300, 400, 500)
    }
    shape = {"var_name": "t2", "lat0": 0, "lon0": 0, "ny": 1, "nx": 1}
    chunks = [
        shape | {"object_key": keys[100 * n], "step": n, "node_values": [10 * n]}
        for n in (1, 2, 3)
    ]
    inputs, output = tmp_path / "in", tmp_path / "out"
    write_tables(
        inputs,
        forecast_models=[{}],
        source_chunks=[*chunks, shape | {"object_key": keys[400]}],
        hex_cells=[
            {"h3_index": make_cell_id(8, 0, 0), "h3_res": 2, "lat": 0, "lon": 0}
        ],
        cell_terrain=[],
    )

    def announce(*listed):
        write_tables(inputs, source_listing=[{"object_key": key} for key in listed])
        archive = Archive(spark, str(output))
        RunPublisher(Tables(spark, str(inputs)), archive, Request((2,))).run()
        return sorted(
            (row.h3_res, row.temperature_2m_c) for row in archive.read().collect()
        )

    assert announce(keys[200], keys[500], "ALPH/", "junk") == [(1, 20), (2, 20)]
    finished = get_data_file_mtimes(output)
    assert announce(keys[100], keys[200]) == [(1, 20), (2, 20)]
    assert get_data_file_mtimes(output) == finished

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Archive, "replace", stop_after(Archive.replace))
        announce(keys[300])
    assert announce() == [(1, 30), (2, 30)]
    assert announce(keys[400]) == []
    assert (
        not get_data_file_mtimes(output)
        and len(list(output.glob("_superseded/**/*.parquet"))) == 2
    )


def test_the_detector_reads_only_the_log_of_a_batchs_run_dates(spark, tmp_path):
    inputs, output = tmp_path / "in", tmp_path / "out"
    write_tables(inputs, forecast_models=[{}])

    def announce(stamp):
        write_tables(
            inputs, source_listing=[{"object_key": f"ALPH/A_{stamp}_f000_f240_06.nc"}]
        )
        return (
            streams.stream_last_seen(spark, str(inputs), str(output)).first().new_files
        )

    announce(2020010100)
    (old,) = output.glob("arrivals/trigger_log/date=2020-01-01/*.parquet")
    old.write_text("deliberately damaged for this test")
    assert [announce(stamp) for stamp in (2026040100, 2026040100, "junk")] == [2, 2, 2]


def test_a_missing_table_is_an_error_and_not_an_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="forecast_grid"):
        Tables(spark, str(tmp_path)).stream("forecast_grid")
