"""A persistent spatial index of elevation tiles, so that a job opens only files that overlap its bounding boxes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgecast.functions import derive
from ridgecast.operators import mosaic
from ridgecast.operators.skew import broadcast_if_small
from ridgecast.operators.spatial import BOX_COLUMNS
from ridgecast.session import checkpoint
from ridgecast.sources import native
from ridgecast.sources.file_sets import FileSet
from ridgecast.sources.folders import is_directory
from ridgecast.sources.listings import list_files
from ridgecast.sources.partitioned import PARQUET_OPTIONS, range_partition
from ridgecast.sources.tables import SCHEMAS
from ridgecast.sources.versioned import VersionedTable

# A file is assumed unchanged as long as these columns match.
_FILE_VERSION_KEY = ["file_path", "modified", "size_bytes"]
_BUCKET_SIZE_DEG = 2


class TileIndex(ABC):
    """An index of the tile footprints under ``store_path``, persisted as a table at ``path``."""

    _file_names: str

    def __init__(self, spark: SparkSession, store_path: str, path: str):
        self._spark = spark
        self._store = store_path
        self._table = VersionedTable(spark, path)

    @abstractmethod
    def _describe(self, files_df: DataFrame) -> DataFrame:
        """Return each tile's ``file_path``, ``tile_id`` and footprint, or the ``problem`` of an unreadable file."""

    @abstractmethod
    def _fetch(self, entries_df: DataFrame) -> DataFrame:
        """Read the ``dem_tiles`` rows for the given index entries."""

    def refresh(self) -> None:
        """Update the index incrementally. Only new and modified files are opened, and no elevation values are read."""
        if not is_directory(self._spark, self._store):
            raise FileNotFoundError(f"There is no elevation store at {self._store}.")
        files_df = checkpoint(
            list_files(self._spark, self._store).filter(
                F.col("object_key").rlike(self._file_names)
            )
        )
        versions_df = files_df.select(*_FILE_VERSION_KEY)
        index_df = self._table.read(versions_df.schema)
        changed_df = checkpoint(
            files_df.join(
                index_df.select(*_FILE_VERSION_KEY).distinct(),
                _FILE_VERSION_KEY,
                "left_anti",
            )
        )
        if (
            "tile_id" in index_df.columns
            and changed_df.isEmpty()
            and index_df.join(versions_df, _FILE_VERSION_KEY, "left_anti").isEmpty()
        ):
            return
        new_entries_df = changed_df.select("object_key", *_FILE_VERSION_KEY).join(
            self._describe(changed_df), "file_path", "left"
        )
        self._table.write(
            new_entries_df.unionByName(
                index_df.join(versions_df, _FILE_VERSION_KEY, "left_semi"),
                allowMissingColumns=True,
            )
        )

    def entries(self) -> DataFrame:
        """Return one row per tile, with its footprint and source file."""
        return self._table.read().filter("problem IS NULL AND tile_id IS NOT NULL")

    def unreadable(self) -> DataFrame:
        """Return the ``object_key`` and ``problem`` of each file whose footprint could not be read."""
        return (
            self._table.read()
            .filter("problem IS NOT NULL")
            .select("object_key", "problem")
        )

    def tiles(self, regions_df: DataFrame | None = None) -> DataFrame:
        """Read the tiles the regions' rasters require, or all by default. Tiles are pruned before any file is opened."""
        return self._fetch(
            self.entries()
            if regions_df is None
            else mosaic.select_required_tiles(regions_df, self.entries())
        )


class GeoTiffIndex(TileIndex):
    """An index of ``<provider>/*.tif`` files. In a large file, only windows that overlap a bounding box are read."""

    _file_names = r"(?i)\.tiff?\z"

    def _describe(self, files_df: DataFrame) -> DataFrame:
        return native.list_elevation_windows(files_df).drop("object_key")

    def _fetch(self, entries_df: DataFrame) -> DataFrame:
        return checkpoint(native.read_windows(entries_df))


class TileTableIndex(TileIndex):
    """An index of a ``dem_tiles`` Parquet directory, ideally one written by ``store_tiles``."""

    _file_names = r"\.parquet\z"

    def _rows_of(self, files_df: DataFrame) -> DataFrame:
        return (
            self._spark.read.schema(SCHEMAS["dem_tiles"])
            .parquet(self._store)
            .filter(FileSet.of(files_df).holds())
        )

    def _describe(self, files_df: DataFrame) -> DataFrame:
        return self._rows_of(files_df).selectExpr(
            "_metadata.file_path", "tile_id", *BOX_COLUMNS, "string(NULL) AS problem"
        )

    def _fetch(self, entries_df: DataFrame) -> DataFrame:
        tile_keys_df = broadcast_if_small(entries_df.select("tile_id", "file_path"))
        return self._rows_of(tile_keys_df).join(tile_keys_df, "tile_id", "left_semi")


def store_tiles(tiles_df: DataFrame, path: str, tiles_per_file: int = 256) -> None:
    """Append tiles to ``path``, clustered spatially so that reading one area touches few files."""
    bucket_exprs = {
        f"square_{axis}": f"floor(min_{axis} / {_BUCKET_SIZE_DEG})"
        for axis in ("lat", "lon")
    }
    clustered_df = range_partition(
        derive(tiles_df, **bucket_exprs), *bucket_exprs
    ).sortWithinPartitions(*bucket_exprs, "min_lat", "min_lon")
    clustered_df.drop(*bucket_exprs).write.options(
        maxRecordsPerFile=tiles_per_file, **PARQUET_OPTIONS
    ).parquet(path, "append")
