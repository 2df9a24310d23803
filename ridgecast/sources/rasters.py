"""Storage for terrain rasters, one per region, each at its own resolution."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ridgecast.functions import derive, aliased_columns
from ridgecast.functions.numeric import number
from ridgecast.operators.raster import Raster
from ridgecast.operators.skew import join_lookup
from ridgecast.schema import TERRAIN_FIELDS
from ridgecast.session import create_empty_df
from ridgecast.sources.folders import join_path, escape_glob
from ridgecast.sources.partitioned import PARQUET_OPTIONS
from ridgecast.sources.versioned import VersionedTable

_COLUMNS = ("region_id", "iy", "ix", *TERRAIN_FIELDS)
_FILE_SCHEMA = f"region_id bigint, iy int, ix int, {', '.join(f'{name} double' for name in TERRAIN_FIELDS)}, build string"


def _get_latest_builds(entries: DataFrame) -> DataFrame:
    latest_exprs = {
        name: f"min_by({name}, is_stored)" for name in ("build", "pixels_per_degree")
    }
    return entries.groupBy("region_id").agg(*aliased_columns(**latest_exprs))


class RasterStore:
    """Stores each build in its own directory, with an index that maps each region to its current build.

    Rebuilding a region replaces its raster, at any resolution, without affecting or rewriting other regions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._index = VersionedTable(spark, join_path(path, "index"))

    def replace(
        self, regions_df: DataFrame, terrain_df: DataFrame, pixels_per_degree: float
    ) -> DataFrame:
        """Replace the given regions' rasters, even those with no pixels in ``terrain_df``. Return the stored rows."""
        build_id = uuid.uuid4().hex[:12]
        pixels_df = derive(
            terrain_df.select(*_COLUMNS), build=f"'{build_id}'"
        ).sortWithinPartitions(*_COLUMNS[:3])
        pixels_df.write.options(**PARQUET_OPTIONS).parquet(
            join_path(self._path, "builds", build_id)
        )
        entries = regions_df.select(
            "region_id",
            *aliased_columns(
                build=f"'{build_id}'", pixels_per_degree=number(pixels_per_degree)
            ),
        )
        self._index.merge(entries, _get_latest_builds)
        return self._builds([build_id]).drop("build")

    def _builds(self, build_ids: list[str]) -> DataFrame:
        paths = [
            escape_glob(join_path(self._path, "builds", build_id))
            for build_id in build_ids
        ]
        return (
            self._spark.read.schema(_FILE_SCHEMA).parquet(*paths)
            if paths
            else create_empty_df(self._spark, _FILE_SCHEMA)
        )

    def read(self) -> Raster:
        """Read the current rasters for sampling. Pixels include all five terrain fields."""
        index_df = self._index.read()
        builds_df = self._builds(index_df.selectExpr("collect_set(build)").first()[0])
        pixels_df = join_lookup(
            builds_df,
            index_df.drop("pixels_per_degree"),
            ["region_id", "build"],
            "iy, shiftright(ix, 4)",
        )
        return Raster(pixels_df.select(*_COLUMNS), index_df.drop("build"))
