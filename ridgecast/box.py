"""The latitude/longitude bounding box of a job request."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bounding box spanning at least this many degrees on both axes is treated as global.
GLOBAL_LAT_SPAN = 170
GLOBAL_LON_SPAN = 350


@dataclass(frozen=True)
class Box:
    """A bounding box in degrees, with inclusive bounds. Defaults to the whole globe."""

    min_lat: float = -90.0
    max_lat: float = 90.0
    min_lon: float = -180.0
    max_lon: float = 180.0

    @classmethod
    def parse(cls, text: str) -> "Box":
        """Parse ``min_lat,max_lat,min_lon,max_lon``, raising ``ValueError`` unless it is four finite numbers."""
        try:
            bounds = [float(part) for part in text.split(",")]
        except ValueError:
            bounds = []
        if len(bounds) != 4 or not all(map(math.isfinite, bounds)):
            raise ValueError(
                f"A box is four numbers, min_lat,max_lat,min_lon,max_lon; got {text!r}."
            )
        return cls(*bounds)

    @property
    def is_global(self) -> bool:
        lat_span = self.max_lat - self.min_lat
        lon_span = self.max_lon - self.min_lon
        return lat_span >= GLOBAL_LAT_SPAN and lon_span >= GLOBAL_LON_SPAN

    @property
    def is_reversed(self) -> bool:
        return self.min_lat > self.max_lat or self.min_lon > self.max_lon

    def holds_cell(self) -> Column:
        """Return a predicate for rows whose ``lat`` and ``lon`` (-180 to 180) are inside the box."""
        if self.is_global:
            return F.lit(True)
        in_lat_range = F.col("lat").between(self.min_lat, self.max_lat)
        return in_lat_range & F.col("lon").between(self.min_lon, self.max_lon)

    def holds_node(self, padding: float) -> Column:
        """Return a predicate for rows whose ``lat`` and ``lon`` (0 to 360) are within ``padding`` degrees of the box.

        A box crossing the prime meridian is split into two simple range filters, which can be pushed down
        to Parquet scans to skip row groups.
        """
        if self.is_global or self.is_reversed:
            return F.lit(self.is_global)
        in_lat_range = F.col("lat").between(
            self.min_lat - padding, self.max_lat + padding
        )
        west = self.min_lon - padding
        east = self.max_lon + padding
        if east - west >= 360:
            return in_lat_range
        west, east = west % 360, east % 360
        west_filter = F.col("lon") >= west
        east_filter = F.col("lon") <= east
        return in_lat_range & (
            west_filter & east_filter if west <= east else west_filter | east_filter
        )
