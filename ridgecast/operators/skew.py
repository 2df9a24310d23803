"""Skew-resistant joins for data in which one run or region accounts for a large share of the rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgecast.functions import derive, aliased_columns, over
from ridgecast.session import checkpoint, observe_metrics, get_task_count

BROADCAST_LIMIT_BYTES = 64 * 1024**2
MIN_SALT_BUCKETS = 32


class Lookup(NamedTuple):
    """A checkpointed DataFrame with its observed metrics and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool
    figures: dict

    @classmethod
    def of(cls, rows: DataFrame, **metric_exprs: str) -> "Lookup":
        """Checkpoint a DataFrame with a flat schema, collecting its estimated size and the given metrics."""
        string_sizes = [
            f"coalesce(octet_length(`{name}`), 0)"
            for name, dtype in rows.dtypes
            if dtype == "string"
        ]
        row_bytes = " + ".join([f"{8 * (len(rows.columns) + 1)}L", *string_sizes])
        rows, observation = observe_metrics(
            rows, bytes=f"coalesce(sum({row_bytes}), 0)", **metric_exprs
        )
        checkpointed = checkpoint(rows)
        metrics = observation.get
        return cls(checkpointed, metrics["bytes"] <= BROADCAST_LIMIT_BYTES, metrics)

    def narrowed(self, rows: DataFrame) -> "Lookup":
        """Return a copy that wraps a derived DataFrame. The size estimate is reused, so ``rows`` must be no larger."""
        return self._replace(rows=rows)

    @property
    def side(self) -> DataFrame:
        """The DataFrame to join, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if its estimated size is within the limit.

    A larger DataFrame uses a shuffle join. Both sides are then reshuffled, so adaptive query execution can
    split a hot key, which it cannot do when joining to an aggregate already partitioned by that key.
    """
    return Lookup.of(rows).side


def with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``salt`` column with at least as many buckets as there are shuffle partitions.

    Both sides of a join must use the same bucket count, so it cannot depend on the core count, which can change.
    """
    num_buckets = max(
        MIN_SALT_BUCKETS,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return derive(rows, salt=f"pmod(hash({spread_by}), {num_buckets})")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Lookup,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows with skewed, non-null join keys to a lookup table with unique keys.

    A small ``lookup`` is broadcast. A large one is replicated for each salt value that occurs with a key.
    """
    lookup = lookup if isinstance(lookup, Lookup) else Lookup.of(lookup)
    if lookup.is_small:
        return rows.join(lookup.side, [*keys], how)
    rows = with_salt(rows, spread_by)
    salted_lookup = (
        rows.select(*keys, "salt").distinct().join(lookup.rows, [*keys], how)
    )
    return rows.join(salted_lookup, [*keys, "salt"]).drop("salt")


def join_crowded(
    rows: DataFrame,
    wide_lookup: DataFrame,
    keys: Sequence[str],
    rows_per_bucket: int,
    how: str = "inner",
) -> DataFrame:
    """Join materialized rows to a lookup table with one large row per key, without broadcasting that table.

    A key with more than ``rows_per_bucket`` rows is salted into buckets, and its lookup row is replicated for each
    bucket. Other keys are not split.
    """
    bucket_counts = rows.groupBy(*keys).agg(
        *aliased_columns(parts=f"int(ceil(count(*) / {rows_per_bucket}))")
    )
    hot_keys = Lookup.of(bucket_counts.filter("parts > 1"), crowds="count(*)")
    if not hot_keys.figures["crowds"]:
        return rows.join(wide_lookup.hint("merge"), [*keys], how)
    rows, wide_lookup = (
        df.join(hot_keys.side, [*keys], "left").fillna(1, "parts")
        for df in (rows, wide_lookup)
    )
    replicated = derive(wide_lookup, part="explode(sequence(0, parts - 1))").drop(
        "parts"
    )
    rows = (
        derive(rows, part="pmod(hash(*), parts)")
        .drop("parts")
        .repartition(get_task_count(rows), *keys, "part")
    )
    return rows.join(replicated.hint("merge"), [*keys, "part"], how).drop("part")


def compute_salted_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: tuple[str, str]
) -> DataFrame:
    """Compute group-level aggregates of salted rows, repeated for each salt value in the group.

    Each aggregate is ``(function, expression)``, where the function is ``min``, ``max`` or ``sum``. Joining the
    result back on the keys and salt distributes a large group across many tasks without needlessly
    replicating small groups. The window processes only one row per salt value.
    """
    partial_aggs = {
        name: f"{function}({expression})"
        for name, (function, expression) in aggregates.items()
    }
    final_aggs = {
        name: f"{function}({name}) {over(keys)}"
        for name, (function, _) in aggregates.items()
    }
    return derive(
        rows.groupBy(*keys, "salt").agg(*aliased_columns(**partial_aggs)), **final_aggs
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling an entire group to one task."""
    return join_lookup(
        rows, rows.groupBy(*keys).agg(*aliased_columns(**aggregates)), keys, spread_by
    )
