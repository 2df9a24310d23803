"""Ingest decoded source files as grid rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from ridgecast.operators import chunks
from ridgecast.session import checkpoint, side_jobs
from ridgecast.sources.folders import join_path
from ridgecast.sources.landed import LandedGrid
from ridgecast.sources.reports import write_report
from ridgecast.sources.tables import Tables


class IngestResult(NamedTuple):
    """The stored grid, and the reports of rejected files and malformed chunks."""

    grid: LandedGrid
    refused_files: DataFrame
    broken_chunks: DataFrame


def ingest_files(
    tables: Tables,
    output_path: str,
    selection: chunks.ChunkSelection = chunks.ChunkSelection(),
    infer_lattice: bool = False,
) -> IngestResult:
    """Write the runs from accepted files to ``<output_path>/grid``. Re-ingesting a run overwrites it.

    With ``infer_lattice``, each run keeps its native grid spacing and must be published with the same setting.
    """
    unpack_chunks = chunks.to_own_lattices if infer_lattice else chunks.to_grid
    chunks_df = tables["source_chunks"]
    models_df = tables["forecast_models"]
    grid = LandedGrid(tables.spark, join_path(output_path, "grid"))
    file_statuses_df = checkpoint(chunks.get_file_statuses(chunks_df, models_df))
    with side_jobs(tables.spark) as submit:
        rejected_future = submit(
            write_report,
            chunks.get_rejected_files(file_statuses_df),
            output_path,
            "refused_files",
        )
        malformed_future = submit(
            write_report, chunks.broken_chunks(chunks_df), output_path, "broken_chunks"
        )
        grid.replace(
            unpack_chunks(
                chunks_df, chunks.accepted(file_statuses_df), models_df, selection
            )
        )
    return IngestResult(grid, rejected_future.result(), malformed_future.result())
