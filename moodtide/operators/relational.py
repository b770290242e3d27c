"""Relational helpers that preserve parallelism under data skew."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.columns import ColumnOrName

MAX_BROADCAST_BYTES = 32 * 2**20


def with_column_no_pushdown(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add an expensive column while blocking pushdown of the filters that depend on it.

    The optimizer inlines a projection into every filter that it pushes down, which would parse a
    message or score a post several times. It does not push these filters through a generator.
    """
    return df.withColumn(output_col, F.explode(F.array(value)))


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark applies the limit before
    the shuffle too, so a skewed group shuffles at most `limit` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `key`, keeping the first row according to `order_by`."""
    return top_per_group(df, key, order_by, 1, "_rank").drop("_rank")


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution can split the hot keys of `left` across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step reuses the join's partitioning. Neither holds next to an aggregation on the same keys.
    Adding a hash of the keys as an extra join key forces a dedicated shuffle. Spark can still
    broadcast a side that turns out to be small enough.
    """
    key_hash = F.xxhash64(*on)
    return (
        left.withColumn("_route", key_hash)
        .join(right.withColumn("_route", key_hash), [*on, "_route"], how)
        .drop("_route")
    )


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if the measured size of `df` is at most `MAX_BROADCAST_BYTES`.

    Larger inputs are returned unchanged for a shuffle join. Triggers a Spark job.
    """
    (total_bytes,) = df.agg(F.sum(F.lit(row_bytes))).first()
    return F.broadcast(df) if (total_bytes or 0) <= MAX_BROADCAST_BYTES else df


def with_previous_value(
    df: DataFrame, output_col: str, value: ColumnOrName, time: str, block: int
) -> DataFrame:
    """Add the latest non-null `value` from the preceding rows of a single time series.

    The series is partitioned into blocks of `block` time units, which are scanned in parallel. Only
    the last non-null value of each block goes through the single-partition window across blocks.
    """
    with_blocks = df.withColumn("_block", F.floor(F.col(time) / block))
    block_window = (
        Window.partitionBy("_block")
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    global_window = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    opening_values = (
        with_blocks.groupBy("_block")
        .agg(F.max_by(value, F.when(F.isnotnull(value), F.col(time))).alias("closing"))
        .select(
            "_block",
            F.last("closing", ignorenulls=True).over(global_window).alias("_opening"),
        )
    )
    return (
        with_blocks.withColumn(
            output_col, F.last(value, ignorenulls=True).over(block_window)
        )
        .join(opening_values, "_block", "left")
        .withColumn(output_col, F.coalesce(output_col, "_opening"))
        .drop("_block", "_opening")
    )


def collect_min_max(df: DataFrame, value: ColumnOrName) -> tuple[int, int] | None:
    """Return the min and max of `value`, or None if there are no values. Triggers a Spark job."""
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    return None if min_value is None else (min_value, max_value)


def collect_distinct_times(df: DataFrame, time: ColumnOrName) -> list:
    """Collect the distinct days, hours or minutes in ascending order.

    The result size is bounded by the time span of the data. Triggers a Spark job.
    """
    return sorted(value for (value,) in df.select(time).distinct().collect())


def collect_distinct_days(df: DataFrame) -> list[str]:
    return collect_distinct_times(df, "day")


def is_one_of(column: str, values: Collection[int]) -> Column:
    """Build an `isin` predicate for thousands of integers without a JVM call per value."""
    sql_literals = ", ".join(f"{value:d}L" for value in sorted(values))
    return F.expr(f"`{column}` IN ({sql_literals})") if values else F.lit(False)
