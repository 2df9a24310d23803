"""Enumerate H3 cell ids, expand them to ancestors or descendants, and parse id strings."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ridgecast.functions import cell_ids, derive, add_optimizer_barrier, aliased_columns

_IDS_PER_TASK = 20_000_000
_LEVELS_PER_EXPLODE = 3


def generate_all_cells(spark: SparkSession, resolutions: Iterable[int]) -> DataFrame:
    """Generate every cell on the globe at each resolution. Resolution r has 2 + 120 * 7^r cells."""

    def generate_candidates(res: int) -> DataFrame:
        num_ids = cell_ids.BASE_CELLS * 7**res
        num_partitions = max(
            num_ids // _IDS_PER_TASK,
            min(num_ids // 100_000 + 1, spark.sparkContext.defaultParallelism),
        )
        cell_expr = cell_ids.descendant(
            cell_ids.from_base_cell(f"id div {7**res}L"), res, "id", res
        )
        return spark.range(num_ids, numPartitions=num_partitions).selectExpr(
            f"{cell_expr} AS h3_index", f"{res} AS h3_res"
        )

    candidates = reduce(DataFrame.unionByName, map(generate_candidates, resolutions))
    return _filter_valid_cells(candidates)


def _filter_valid_cells(candidates: DataFrame) -> DataFrame:
    return add_optimizer_barrier(candidates, "h3_index").filter(
        f"NOT {cell_ids.in_deleted_pentagon_sector('h3_index')}"
    )


def count_cell_coverage(enumerated: DataFrame, listed: DataFrame) -> DataFrame:
    """Summarise the enumerated ids and count the valid ``listed`` ids per resolution and base cell."""
    group_keys = {
        "h3_res": cell_ids.resolution("h3_index"),
        "base_cell": cell_ids.base_cell("h3_index"),
    }
    aggregates = aliased_columns(
        cells="count(*)",
        min_index="min(h3_index)",
        max_index="max(h3_index)",
        index_sum="sum(CAST(h3_index AS decimal(28, 0)))",
    )
    listed_counts = (
        listed.filter(cell_ids.is_valid_cell("h3_index"))
        .groupBy(*aliased_columns(**group_keys))
        .agg(*aliased_columns(listed="count(*)"))
    )
    return (
        enumerated.groupBy(*aliased_columns(**group_keys))
        .agg(*aggregates)
        .join(listed_counts, [*group_keys], "left")
        .fillna(0, ["listed"])
    )


def explode_ancestors(cells: DataFrame) -> DataFrame:
    """Return one row per cell and coarser resolution, with the cell's ancestor at that resolution."""
    cells = cells.select(
        "h3_index", *aliased_columns(cell_res=cell_ids.resolution("h3_index"))
    ).filter("cell_res > 0")
    pairs = cells.selectExpr(
        "h3_index", "explode(sequence(0, cell_res - 1)) AS ancestor_res", "cell_res"
    )
    pairs = derive(pairs, ancestor_index=cell_ids.ancestor("h3_index", "ancestor_res"))
    return derive(pairs, ancestor_hex=cell_ids.to_hex("ancestor_index"))


def expand_to_resolution(
    cells: DataFrame, target_res: str, max_levels: int
) -> DataFrame:
    """Replace each cell (``h3_index``, ``h3_res``) with its descendants at ``target_res``, up to ``max_levels`` finer."""
    cells = derive(
        cells, ordinal=f"explode(sequence(0, int(pow(7, {target_res} - h3_res)) - 1))"
    )
    descendants = derive(
        cells,
        h3_index=cell_ids.descendant("h3_index", target_res, "ordinal", max_levels),
        h3_res=target_res,
    )
    return _filter_valid_cells(descendants.drop("ordinal"))


def explode_descendants(cells: DataFrame, depth: int) -> DataFrame:
    """Replace each cell with its descendants ``depth`` resolutions finer, exploding in steps to keep arrays small."""
    for current_depth in range(0, depth, _LEVELS_PER_EXPLODE):
        levels = min(_LEVELS_PER_EXPLODE, depth - current_depth)
        cells = expand_to_resolution(cells, f"h3_res + {levels}", levels)
    return cells


def with_parsed_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``parsed_id``, the cell id parsed from the hexadecimal ``id_column``, or null if it is invalid."""
    df = add_optimizer_barrier(
        derive(df, parsed_id=cell_ids.from_hex(id_column)), "parsed_id"
    )
    return derive(
        df, parsed_id=f"if({cell_ids.is_valid_cell('parsed_id')}, parsed_id, NULL)"
    )


def validate_id_strings(df: DataFrame, id_column: str = "h3_index") -> DataFrame:
    """Return one row per distinct id string, with its count and, if valid, its parsed value and canonical form."""
    id_counts = (
        df.selectExpr(f"{id_column} AS id_text")
        .dropna()
        .groupBy("id_text")
        .agg(*aliased_columns(n_rows="count(*)"))
    )
    return with_parsed_ids(id_counts, "id_text").select(
        "id_text",
        *aliased_columns(is_valid="parsed_id IS NOT NULL", h3_index="parsed_id"),
        *aliased_columns(
            h3_res=cell_ids.resolution("parsed_id"),
            canonical_hex=cell_ids.to_hex("parsed_id"),
        ),
        "n_rows",
    )
