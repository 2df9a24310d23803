"""Roll published runs up to coarser resolutions, and resume interrupted rollups."""

import logging
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame

from ridgecast.functions import derive, aliased_columns, over
from ridgecast.operators import rollup
from ridgecast.operators.published import Layouts
from ridgecast.schema import MIN_ROLLUP_RESOLUTION, PARTITION_COLUMNS, PUBLISHED_RUN_KEY
from ridgecast.session import checkpoint, side_jobs
from ridgecast.sources.archive import Archive
from ridgecast.sources.cell_ranges import SINGLE_RANGE, CellRanges
from ridgecast.sources.folders import is_directory, join_path
from ridgecast.sources.reports import write_report

_COMMIT_MARKERS = "rollup_receipts"


class RollupResult(NamedTuple):
    """The stored report of row counts per level, and the newly written levels."""

    counts: DataFrame
    written: DataFrame


def write_rollup_levels(
    df: DataFrame,
    archive: Archive,
    layouts: Layouts | None = None,
    levels: int | None = None,
    ranges: CellRanges | None = None,
) -> DataFrame:
    """Write the coarser levels of ``df``, up to ``levels`` of them, and return each written row's partition columns.

    Each level is committed independently while the next is computed, so it survives a later failure. The
    levels are already range-partitioned by cell, so they are written without another shuffle.
    """
    ranges, written_dfs = (
        SINGLE_RANGE if archive.one_file else ranges or CellRanges.of(df)
    ), [df.limit(0)]
    level_dfs = rollup.cascade(
        df,
        lambda level_df, cell_expr, levels_up: ranges.coarser(levels_up).with_task(
            level_df, cell_expr, *PARTITION_COLUMNS
        ),
    )
    with side_jobs(archive.spark) as submit:
        for level_df in islice(level_dfs, levels):
            submit(partial(archive.replace, level_df, layouts, is_arranged=True))
            written_dfs.append(level_df)
    return reduce(
        DataFrame.union,
        (level_df.select(*PARTITION_COLUMNS) for level_df in written_dfs),
    )


def roll_up(df: DataFrame, archive: Archive) -> RollupResult:
    """Roll up each run from its finest resolution and write the levels to ``archive``."""
    written_df = write_rollup_levels(
        rollup.finest_rows(df), archive, ranges=CellRanges.of(df)
    )
    counts_df = written_df.groupBy("h3_res").agg(*aliased_columns(n_rows="count(*)"))
    return RollupResult(
        write_report(counts_df, archive.root, "rows_per_level", logging.INFO),
        archive.read(written_df),
    )


def _fingerprint_partitions(archive: Archive) -> DataFrame:
    """Return each partition's file fingerprint, along with that of its run's finest-resolution partition."""
    run_window = over(PUBLISHED_RUN_KEY)
    return derive(
        archive.fingerprints(),
        finest=f"max(h3_res) {run_window}",
        source=f"max_by(fingerprint, h3_res) {run_window}",
    )


def _find_resume_points(archive: Archive) -> DataFrame:
    """Return each incomplete run's coarsest level that is reached through consecutive valid commit markers."""
    fingerprints_df = _fingerprint_partitions(archive)
    markers_path = join_path(archive.root, _COMMIT_MARKERS)
    if is_directory(archive.spark, markers_path):
        markers_df = derive(
            archive.spark.read.schema(fingerprints_df.schema)
            .parquet(markers_path)
            .distinct(),
            vouched="true",
        )
        fingerprints_df = fingerprints_df.join(
            markers_df, fingerprints_df.columns, "left"
        ).filter("h3_res = finest OR vouched")
    else:
        fingerprints_df = fingerprints_df.filter("h3_res = finest")
    ranked_df = derive(
        fingerprints_df, depth=f"row_number() {over(PUBLISHED_RUN_KEY, 'h3_res DESC')}"
    )
    resume_points_df = (
        ranked_df.filter("h3_res = finest - depth + 1")
        .groupBy(*PUBLISHED_RUN_KEY)
        .agg(*aliased_columns(h3_res="min(h3_res)"))
    )
    return resume_points_df.filter(f"h3_res > {MIN_ROLLUP_RESOLUTION}")


def advance_rollup(archive: Archive, levels: int | None = None) -> None:
    """Write up to ``levels`` more levels for each incomplete run, using only the archive as input.

    A stored level is complete only if a commit marker matches the current fingerprints of both that level
    and the run's finest level. Stale levels from an earlier version of the run are therefore always recomputed.
    """
    resume_points_df = checkpoint(_find_resume_points(archive))
    written_df = write_rollup_levels(
        archive.read(resume_points_df),
        archive,
        archive.layouts(resume_points_df),
        levels,
    )
    if not written_df.isEmpty():
        markers_df = _fingerprint_partitions(archive).join(
            written_df.distinct(), [*PARTITION_COLUMNS], "left_semi"
        )
        markers_df.write.parquet(
            join_path(archive.root, _COMMIT_MARKERS), mode="append"
        )


def complete_rollup(archive: Archive) -> None:
    """Complete an archive's rollup. The first level is most of the work, so its commit markers are written immediately."""
    advance_rollup(archive, levels=1)
    advance_rollup(archive)
