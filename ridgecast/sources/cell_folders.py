"""Write cell tables partitioned by resolution (``h3_res=R``) and sorted by cell id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgecast.functions import cell_ids
from ridgecast.sources.partitioned import range_partition, overwrite_partitions

# File boundaries align with blocks of 2^18 cell ids.
_FILE_BLOCK_BITS = 18


def repartition_by_cell_range(cells: DataFrame) -> DataFrame:
    """Range-partition cells so that the output files have non-overlapping id ranges."""
    return range_partition(
        cells, "h3_res", F.expr(cell_ids.id_block("h3_index", _FILE_BLOCK_BITS))
    )


def store_cells(cells: DataFrame, path: str) -> DataFrame:
    """Overwrite the resolutions present in ``cells``, without repartitioning, and return the stored table."""
    overwrite_partitions(cells, path, ["h3_res"], ["h3_index"])
    return (
        cells.sparkSession.read.schema(cells.schema)
        .parquet(path)
        .select(*cells.columns)
    )
