"""Validation of decoded source files and their ingestion into the forecast grid."""

from pyspark.sql import DataFrame, SparkSession

from ridgecast.box import Box
from ridgecast.operators import chunks, grid
from ridgecast.plans.ingest import ingest_files
from ridgecast.session import new_scratch_path
from ridgecast.sources.tables import Tables


def source_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source file and report its model, run time, invalid chunks and acceptance status."""
    tables = Tables(spark, data_dir)
    return chunks.validate_files(tables["source_chunks"], tables["forecast_models"])


def axis_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode source chunks into values at grid nodes, normalising each file's axis orientation."""
    return chunks.explode_chunks(Tables(spark, data_dir)["source_chunks"])


def ingest_source_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the first five forecast days of accepted files as grid rows and quarantine invalid input."""
    return ingest_files(
        Tables(spark, data_dir), output or new_scratch_path(spark, "ingest")
    ).grid.read()


def bbox_clip(
    spark: SparkSession, data_dir: str, box: str = "39.75,60,-30,-2"
) -> DataFrame:
    """Return the deduplicated grid nodes that a job for ``box`` would read, within the five-day horizon."""
    clipped_df = grid.clip(Tables(spark, data_dir)["forecast_grid"], Box.parse(box))
    return grid.deduplicate_nodes(grid.without_nan(clipped_df))


def run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extent, duplicates, missing values and value range of each ingested run and variable."""
    tables = Tables(spark, data_dir)
    return grid.profile_runs(tables["forecast_grid"], tables["forecast_models"])
