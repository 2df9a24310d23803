"""Read an archive that mixes legacy and current schemas, without rewriting it.

The Parquet reader cannot convert between string and integer ids, so each schema needs its own scan. Executors
read every file's footer, and each file is routed to a scan based on the type of its id column.
"""

from pyspark.sql import DataFrame

from ridgecast.functions import derive
from ridgecast.operators.cells import with_parsed_ids
from ridgecast.operators.published import without_nan
from ridgecast.schema import MEASURES, ROW_KEY
from ridgecast.session import checkpoint, observe_metrics
from ridgecast.sources.archive import Archive
from ridgecast.sources.file_sets import FileSet
from ridgecast.sources.tables import LEGACY_FILE_SCHEMA, column_names


class ArchiveGenerations:
    """Classifies archive files as legacy or current by their ``h3_index`` type, regardless of name or date.

    Parquet files without cell ids are not forecasts and are ignored, as is anything outside the partition
    directories. An unreadable file might be a forecast, so it raises an error unless ``allow_unreadable`` is set.
    """

    def __init__(self, archive: Archive, allow_unreadable: bool = False):
        id_position_expr = "int(array_position(transform(column_names, name -> lower(name)), 'h3_index')) - 1"
        files_df = derive(
            archive.files(), id_type=f"get(column_types, {id_position_expr})"
        )
        files_df, observation = observe_metrics(
            files_df, unreadable="min(if(column_names IS NULL, file_path, NULL))"
        )
        non_current_df = checkpoint(files_df.select("file_path", "id_type")).filter(
            "NOT id_type <=> 'INT64'"
        )
        if observation.get["unreadable"] and not allow_unreadable:
            raise ValueError(
                f"Some files of the archive cannot be read, such as {observation.get['unreadable']}."
            )
        self._archive = archive
        self._not_current = FileSet.of(non_current_df)
        self._legacy = FileSet.of(non_current_df.filter("id_type = 'BYTE_ARRAY'"))

    def current(self) -> DataFrame:
        """Read the files with integer cell ids."""
        return (
            self._archive.read_with_paths()
            .filter(f"NOT {self._not_current.holds('file_path')}")
            .drop("file_path")
        )

    def legacy(self) -> DataFrame:
        """Read the files with string cell ids, without converting them."""
        df = self._archive.load("parquet", LEGACY_FILE_SCHEMA).filter(
            self._legacy.holds("file_path")
        )
        return df.select(*column_names("legacy_forecast"))

    def read(self) -> DataFrame:
        """Read all rows with integer cell ids, adding ``origin`` and, for legacy rows, the original ``id_text``.

        Invalid id strings yield a null id. Measures are unchanged, except that NaN values and measures missing
        from a file become null. Filters on the partition columns and on ``origin`` prune files.
        """
        legacy_df = with_parsed_ids(
            self.legacy().withColumnRenamed("h3_index", "id_text"), "id_text"
        )
        legacy_df = derive(legacy_df, h3_index="parsed_id", origin="'legacy'")
        current_df = derive(self.current(), origin="'current'", id_text="string(NULL)")
        columns = *ROW_KEY, *MEASURES, "origin", "id_text"
        return without_nan(
            current_df.select(*columns).union(legacy_df.select(*columns))
        )
