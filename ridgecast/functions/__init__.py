"""Builders for Spark SQL expression strings that use only built-in functions.

Each builder takes column names or other expressions and returns an expression for use in
``selectExpr``, ``where`` or the helpers here. A SQL string needs one JVM call per column, whereas a
``Column`` needs several calls per operator, which adds up to seconds across 22 wide measures.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument. All expressions are evaluated against the input columns."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def over(partition_by: Sequence[str], order_by: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    return f"OVER (PARTITION BY {', '.join(partition_by)}{f' ORDER BY {order_by}' if order_by else ''})"


def stack(expressions_by_label: dict[str, list[str]], *columns: str) -> str:
    """Unpivot each row into one row per label, with the label and its expressions aliased as ``columns``."""
    values = ", ".join(
        f"'{label}', {', '.join(expressions)}"
        for label, expressions in expressions_by_label.items()
    )
    return f"stack({len(expressions_by_label)}, {values}) AS ({', '.join(columns)})"


def text(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def add_optimizer_barrier(
    rows: DataFrame, column: str, in_place: bool = False
) -> DataFrame:
    """Add a zero-cost no-op that prevents the optimizer from collapsing expressions across it.

    Unpivoting one column into itself has two effects. First, it blocks predicate pushdown on that
    column, which would inline the column's expression and evaluate it once per reference. Second,
    codegen starts a new method, which matters because the JVM does not JIT-compile methods over 8000
    bytes, making them about 20x slower. Unpivoting discards the output partitioning; ``in_place``
    explodes a single-element array instead, which is slightly more expensive but avoids a later shuffle.
    """
    if in_place:
        return derive(rows, **{column: f"explode(array({column}))"})
    other_columns = [name for name in rows.columns if name != column]
    return rows.unpivot(other_columns, column, "fenced_column", column).select(
        *rows.columns
    )
