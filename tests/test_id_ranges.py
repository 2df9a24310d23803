"""Tests for cell ID ranges and Parquet row group pruning by bounding box."""

import random
from itertools import groupby, product

import pyarrow.parquet as pq
import pytest

from ridgecast import cli
from ridgecast.box import Box
from ridgecast.functions import cell_ids
from ridgecast.operators import cells, cover, extracts, id_ranges, regions
from ridgecast.plans import places
from ridgecast.plans.request import Request, build_job_targets
from ridgecast.sources.archive import Archive
from ridgecast.sources.tables import Tables
from tests.support import make_cell_id, table

CITY_BOX = Box(45.5, 47.5, 7, 10)
RES, CELLS_PER_GROUP = 5, 50


def create_cells_df(spark, ids, **columns):
    schema = "h3_index bigint, h3_res int, region_id bigint"
    return table(
        spark,
        schema,
        [{"h3_index": index, "h3_res": index >> 52 & 15} | columns for index in ids],
    )


def test_valid_ids_have_consecutive_ranks(spark):
    ranked_df = (
        cells.generate_all_cells(spark, range(4))
        .selectExpr("h3_index", cell_ids.rank("h3_index"))
        .orderBy("h3_index")
    )
    assert [row[1] for row in ranked_df.collect()] == [
        rank for res in range(4) for rank in range(2 + 120 * 7**res)
    ]
    assert (
        create_cells_df(spark, [make_cell_id(121, *[6] * 15)])
        .selectExpr(cell_ids.rank("h3_index"))
        .first()[0]
        == 1 + 120 * 7**15
    )


@pytest.mark.parametrize("block_bits", [(17, 34, 51), (2, 5, 51)])
def test_merged_ranges_match_groups_of_consecutive_ids(spark, monkeypatch, block_bits):
    monkeypatch.setattr(id_ranges, "_BLOCK_BITS", block_bits)
    rng = random.Random(1)
    all_ids = sorted(
        row.h3_index for row in cells.generate_all_cells(spark, [2]).collect()
    )
    ids_by_region = {
        1: set(all_ids),
        2: set(rng.sample(all_ids, 5500)),
        3: {all_ids[7]},
    }
    expected = []
    region_cells_df = create_cells_df(spark, [all_ids[7]], region_id=3)
    for region_id, member_ids in ids_by_region.items():
        region_cells_df = region_cells_df.union(
            create_cells_df(spark, member_ids, region_id=region_id)
        )
        consecutive_groups = (
            list(ids)
            for is_member, ids in groupby(all_ids, member_ids.__contains__)
            if is_member
        )
        expected += [
            (region_id, 2, ids[0], ids[-1], len(ids)) for ids in consecutive_groups
        ]
    ranges_df = id_ranges.merge_ranges(region_cells_df, ["region_id"])
    assert sorted(map(tuple, ranges_df.collect())) == expected
    matched_df = id_ranges.join_on_ranges(
        cells.generate_all_cells(spark, [1, 2, 3]), ranges_df
    ).select("region_id", "h3_index")
    assert sorted(matched_df.collect()) == sorted(
        (region_id, index)
        for region_id, member_ids in ids_by_region.items()
        for index in member_ids
    )


@pytest.mark.parametrize(("most", "at_once"), [(512, 1 << 16), (3, 1 << 16), (3, 5)])
def test_pushdown_filter_keeps_requested_cells_and_excludes_widest_gaps(
    spark, monkeypatch, most, at_once
):
    monkeypatch.setattr(id_ranges, "_MOST_RANGES", at_once)
    ids = {
        make_cell_id(base, 3, *digits)
        for base in (8, 50, 90)
        for digits in product(range(7), (0, 2, 3, 5))
    }
    condition = id_ranges.build_pushdown_filter(
        id_ranges.to_single_cell_ranges(create_cells_df(spark, ids)), most
    )
    matched_ids = {
        row.h3_index
        for row in cells.generate_all_cells(spark, [2, 3]).filter(condition).collect()
    }
    assert ids <= matched_ids and len(matched_ids) == (
        len(ids) if most > len(ids) else 3 * 48
    )
    assert (
        id_ranges.build_pushdown_filter(
            id_ranges.to_single_cell_ranges(create_cells_df(spark, []))
        )
        == "false"
    )


def write_with_corrupt_row_groups(df, path, target_ids):
    """Write sorted cells in small row groups, then corrupt the groups whose min/max range contains no target ID."""
    path.parent.mkdir(parents=True)
    pq.write_table(df.orderBy("h3_index").toArrow(), path, CELLS_PER_GROUP)
    metadata = pq.read_metadata(path)
    content = bytearray(path.read_bytes())
    intact_count = 0
    for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
        id_column = row_group.column(0)
        if any(
            id_column.statistics.min <= index <= id_column.statistics.max
            for index in target_ids
        ):
            intact_count += 1
        else:
            start = id_column.dictionary_page_offset
            size = id_column.total_compressed_size
            content[start : start + size] = b"\xff" * size
    path.write_bytes(content)
    assert 1 < intact_count < metadata.num_row_groups / 20


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Write cell, terrain and archive data for two base cells; return the directory and the cell IDs in ``CITY_BOX``."""
    root = tmp_path_factory.mktemp("stored")
    cover.with_centres(
        cells.explode_descendants(
            create_cells_df(spark, [make_cell_id(15), make_cell_id(28)]), RES
        )
    ).write.parquet(f"{root}/hex_cells.parquet")
    centres_df = Tables(spark, str(root))["hex_cells"]
    city_cell_ids = sorted(
        row.h3_index for row in centres_df.filter(CITY_BOX.holds_cell()).collect()
    )
    forecast_df = centres_df.selectExpr(
        "h3_index",
        "TIMESTAMP_NTZ '2026' AS valid_time",
        "float(lat) AS temperature_2m_c",
    )
    partition_dir = root / f"weather/model=Alpha/date=2026-04-01/hour=0/h3_res={RES}"
    write_with_corrupt_row_groups(
        forecast_df, partition_dir / "data.parquet", city_cell_ids
    )
    terrain_df = centres_df.selectExpr("h3_index", "float(100) AS elev")
    write_with_corrupt_row_groups(
        terrain_df,
        root / f"cell_terrain.parquet/h3_res={RES}/data.parquet",
        city_cell_ids,
    )
    return root, city_cell_ids


def test_read_box_prunes_archive_and_terrain_row_groups(spark, stored):
    root, city_cell_ids = stored
    archive = Archive(spark, str(root))
    terrain_path = f"{root}/cell_terrain.parquet"
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        archive.read().collect()
    place = places.read_box(archive, terrain_path, CITY_BOX)
    assert sorted(row.h3_index for row in place.forecast.collect()) == city_cell_ids
    assert sorted((row.h3_index, row.elev) for row in place.terrain.collect()) == [
        (index, 100) for index in city_cell_ids
    ]
    assert sum(row.cells for row in place.ranges.collect()) == len(city_cell_ids) > 100
    assert places.read_box(archive, terrain_path, Box(1, 0, 0, 1)).forecast.isEmpty()


def test_region_queries_and_job_targets_prune_row_groups(spark, stored):
    tables = Tables(spark, str(stored[0]))
    town_box = Box(46.3, 46.9, 8, 8.8)
    forecast_df = Archive(spark, str(stored[0])).read()
    cell_count = tables["hex_cells"].filter(town_box.holds_cell()).count()
    region_cells_df = extracts.find_cells_in_boxes(
        regions.create_single_region(spark, town_box, [RES]), tables["hex_cells"]
    )
    assert (
        len(
            extracts.get_region_rows(
                forecast_df, region_cells_df, ["temperature_2m_c"]
            ).collect()
        )
        == cell_count
        > 10
    )
    assert (
        len(extracts.get_latest_region_forecast(forecast_df, region_cells_df).collect())
        == cell_count
    )
    for source in ("cells", "auto"):
        assert [
            row.elev
            for row in build_job_targets(
                tables, Request((RES,), town_box, source)
            ).collect()
        ] == [100] * cell_count


def test_cli_extracts_box(spark, stored, tmp_path):
    path_args = [
        "--tables",
        str(stored[0]),
        "--archive-root",
        str(stored[0]),
        "--output",
        str(tmp_path),
    ]
    cli.main(["extract", "--box=45.5,47.5,7,10", *path_args])
    assert (
        sorted(pq.read_table(tmp_path / "forecast")["h3_index"].to_pylist())
        == stored[1]
    )
