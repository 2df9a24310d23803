"""Decode NetCDF forecast files and GeoTIFF elevation files into job input tables."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridgecast.operators.chunks import selection_predicate
from ridgecast.session import checkpoint
from ridgecast.sources import native
from ridgecast.sources.listings import (
    list_files,
    source_partition_glob,
    stream_file_listing,
)
from ridgecast.sources.reports import write_report
from ridgecast.sources.tables import BYTES_PER_BATCH, Tables


def decode_forecast_files(
    listing_df: DataFrame, output: str, wanted: str = "true", any_spacing: bool = False
) -> DataFrame:
    """Decode the ``.nc`` files in a ``list_files`` listing into chunks, and report unreadable files."""
    decoded = native.decode_forecasts(
        listing_df.filter("endswith(object_key, '.nc')"), wanted, any_spacing
    )
    write_report(decoded.unreadable, output, "unreadable_forecast_files")
    return checkpoint(decoded.rows)


def check_elevation_files(
    unreadable_df: DataFrame, output: str, allow_unreadable: bool = False
) -> None:
    """Report unreadable files and raise unless ``allow_unreadable``, since their land would be treated as flat sea."""
    first_failure = write_report(
        unreadable_df, output, "unreadable_elevation_files"
    ).first()
    if first_failure and not allow_unreadable:
        raise ValueError(
            f"Some elevation files cannot be read, such as {first_failure.object_key}. {first_failure.problem}"
        )


def decode_elevation_files(
    spark: SparkSession, root: str, output: str, allow_unreadable: bool = False
) -> DataFrame:
    """Decode all tiles of the GeoTIFF files in ``<root>/<provider>/``. Use ``GeoTiffIndex`` to read by bounding box."""
    decoded = native.decode_elevation(
        list_files(spark, root).filter(r"object_key RLIKE r'(?i)\.tiff?\z'")
    )
    check_elevation_files(decoded.unreadable, output, allow_unreadable)
    return checkpoint(decoded.rows)


class FileStoreTables(Tables):
    """Tables whose source listing and chunks are read from the NetCDF files under ``source_root``.

    Only the files a job selects are decoded, and within them only the slices matching the ``wanted`` predicate.
    If ``days`` is given, only the directories for those run dates are listed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source_root: str,
        output: str,
        wanted: str = selection_predicate(),
        days: Sequence[date] | None = None,
        any_spacing: bool = False,
    ):
        super().__init__(spark, folder)
        self._source_root = source_root
        self._output = output
        self._wanted = wanted
        self._days = days
        self._any_spacing = any_spacing

    def __getitem__(self, name: str) -> DataFrame:
        if name == "source_listing":
            return list_files(
                self.spark, self._source_root, source_partition_glob(self._days)
            )
        return (
            self.chunks(lambda df: df)
            if name == "source_chunks"
            else super().__getitem__(name)
        )

    def chunks(self, select_files: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return decode_forecast_files(
            select_files(self["source_listing"]),
            self._output,
            self._wanted,
            self._any_spacing,
        )

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        if name == "source_listing":
            return stream_file_listing(self.spark, self._source_root, bytes_per_batch)
        return super().stream(name, bytes_per_batch)
