"""Streaming alerts for regions where an incoming forecast run predicts severe wind shear."""

from pyspark.sql import DataFrame, SparkSession

from ridgecast.functions import aliased_columns
from ridgecast.operators import extracts
from ridgecast.schema import PUBLISHED_RUN_KEY
from ridgecast.sources.folders import join_path
from ridgecast.sources.tables import Tables
from ridgecast.sources.versioned import VersionedTable
from ridgecast.streaming import run_foreach_batch

_ALERT_KEY = ("region_id", *PUBLISHED_RUN_KEY)
_ALERT_SCHEMA = (
    "region_id bigint, model string, run_date date, run_hour int, hits bigint,"
    " first_time timestamp_ntz, last_time timestamp_ntz, peak_ms float, peak_index bigint"
)


def _aggregate_by_region_and_run(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*_ALERT_KEY).agg(
        *aliased_columns(
            hits="sum(hits)", first_time="min(first_time)", last_time="max(last_time)"
        ),
        *aliased_columns(
            peak_ms="max(peak_ms)",
            peak_index="min(struct(-peak_ms, peak_index)).peak_index",
        ),
    )


class ShearAlerts:
    """Maintains alerts from the published forecast stream. A run's rows may span any number of micro-batches."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        threshold_ms: int = extracts.SEVERE_SHEAR_MS,
    ):
        self._output = join_path(output, "shear_alerts")
        self._table = VersionedTable(
            spark, self._output, period="trunc(run_date, 'month')"
        )
        self._above = threshold_ms

    def read(self) -> DataFrame:
        """Return one alert per region and run, with its (cell, time) hit count, time range and peak-shear cell."""
        return self._table.read(_ALERT_SCHEMA)

    def absorb(self, hits: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of hits into the alerts table."""
        self._table.merge(hits, _aggregate_by_region_and_run, batch_id)

    def run(self, tables: Tables, trigger_interval: str | None = None) -> None:
        """Process all available forecasts, or run continuously if ``trigger_interval`` is set."""
        region_cells = extracts.find_cells_in_boxes(
            tables["job_regions"], tables["hex_cells"]
        )
        severe_shear = extracts.filter_shear_above(
            tables.stream("published_forecast"), self._above
        )
        hits = extracts.get_region_rows(
            severe_shear, region_cells, ["wind_shear_magnitude_ms"]
        ).select(
            *_ALERT_KEY,
            *aliased_columns(
                hits="1L", first_time="valid_time", last_time="valid_time"
            ),
            *aliased_columns(peak_ms="wind_shear_magnitude_ms", peak_index="h3_index"),
        )
        run_foreach_batch(hits, self._output, self.absorb, trigger_interval)
