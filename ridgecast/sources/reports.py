"""Operational reports of a job's rejected records and metrics."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from ridgecast.session import observe_metrics
from ridgecast.sources.folders import join_path, escape_glob

log = logging.getLogger(__name__)


def write_report(
    rows: DataFrame, output: str, name: str, level: int = logging.WARNING
) -> DataFrame:
    """Write rows to a new directory in ``<output>/_reports/<name>``, log the count if nonzero, and read them back."""
    report_path = join_path(
        output,
        "_reports",
        name,
        f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}",
    )
    observed_df, observation = observe_metrics(rows, count="count(*)")
    observed_df.write.parquet(report_path)
    if count := observation.get["count"]:
        log.log(level, "%s: %d rows in %s", name.replace("_", " "), count, report_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(report_path))
