"""Order statistics that avoid sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridgecast.functions import derive, aliased_columns, over
from ridgecast.session import checkpoint

_POSITIONS_PER_BLOCK = 1024
_BINS_PER_LOG_UNIT = 256


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the window group limit in each map task first, so only candidate rows are shuffled.
    """
    return derive(df, place=f"row_number() {over(keys, order_by)}").filter(
        f"place <= {n}"
    )


def find_sequence_gaps(
    df: DataFrame, keys: Sequence[str], position_expr: str
) -> DataFrame:
    """Find the inclusive ranges (``first``, ``last``) of integers missing between each group's existing positions.

    Gaps are found within blocks of positions, then between blocks using only each block's minimum and maximum.
    """
    positions_df = df.selectExpr(
        *keys,
        f"{position_expr} AS low",
        f"floor({position_expr} / {_POSITIONS_PER_BLOCK}) AS block",
    )
    positions_df = derive(positions_df.distinct(), high="low")
    blocks_df = positions_df.groupBy(*keys, "block").agg(
        *aliased_columns(low="min(low)", high="max(high)")
    )

    def find_gaps(spans_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        return spans_df.select(
            *keys,
            *aliased_columns(
                first=f"lag(high) {over(partition_by, 'low')} + 1", last="low - 1"
            ),
        )

    return (
        find_gaps(positions_df, [*keys, "block"])
        .unionByName(find_gaps(blocks_df, keys))
        .filter("first <= last")
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's count (``n``), exact ``median`` and maximum (``greatest``), ignoring nulls.

    A histogram with narrow logarithmic bins locates the bin that contains each middle rank. Only the
    distinct values in that bin are then sorted.
    """
    counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(*aliased_columns(copies="count(*)"))
    )
    bin_expr = (
        f"floor(signum({value_col}) * ln(1 + abs({value_col})) * {_BINS_PER_LOG_UNIT})"
    )
    counts_df = checkpoint(derive(counts_df, band=bin_expr))
    histogram_df = counts_df.groupBy(*keys, "band").agg(
        *aliased_columns(in_band="sum(copies)", top=f"max({value_col})")
    )
    histogram_df = derive(
        histogram_df,
        below=f"sum(in_band) {over(keys, 'band')} - in_band",
        n=f"sum(in_band) {over(keys)}",
        greatest=f"max(top) {over(keys)}",
    )
    median_bins_df = histogram_df.filter(
        "n BETWEEN 2 * below AND 2 * (below + in_band)"
    )
    candidates_df = counts_df.join(median_bins_df, [*keys, "band"])
    ranked_df = derive(
        candidates_df, up_to=f"below + sum(copies) {over([*keys, 'band'], value_col)}"
    )
    middle_values_df = ranked_df.filter("n BETWEEN 2 * (up_to - copies) AND 2 * up_to")
    return middle_values_df.groupBy(*keys, "n", "greatest").agg(
        *aliased_columns(median=f"avg({value_col})")
    )
