"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from ridgecast.sources.folders import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet``: documents, labels, benchmark or conversations."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and the given column, aliased to ``label``, from the labels table."""
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{column} AS label"
    )
