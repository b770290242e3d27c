"""Exact percentiles per group, without sorting a group or holding it in memory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.operators.relational import skew_join

# Each radix pass resolves about 20 more bits of the result.
_SHIFTS = (40, 20, 0)


def exact_percentiles(
    frequencies: DataFrame, group_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group, with a column for each entry of `percentiles`.

    `frequencies` holds the count (`rows`) of each integer `value` in a group. Percentile p of n
    values is the value at ascending rank ceil(n * p / 100). It is found by radix selection: a
    coarse histogram locates the bucket containing that rank, and only that bucket is refined.
    """
    coarsest_shift, *finer_shifts = _SHIFTS
    histogram = frequencies.groupBy(
        group_col, F.shiftright("value", coarsest_shift).alias("range")
    ).agg(F.sum("rows").alias("rows"))
    target_buckets = _locate_rank_buckets(
        histogram.withColumn("total", F.sum("rows").over(Window.partitionBy(group_col)))
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("place", F.expr("(total * percent + 99) div 100")),
        group_col,
    )
    for parent_shift, shift in zip(_SHIFTS, finer_shifts):
        bucketed = frequencies.withColumn("range", F.shiftright("value", parent_shift))
        target_buckets = _locate_rank_buckets(
            skew_join(bucketed, target_buckets, [group_col, "range"])
            .groupBy(
                group_col,
                "percent",
                "place",
                F.shiftright("value", shift).alias("range"),
            )
            .agg(F.sum("rows").alias("rows")),
            group_col,
        )
    return target_buckets.groupBy(group_col).agg(
        *(
            F.max(F.when(F.col("percent") == percentile, F.col("range"))).alias(name)
            for name, percentile in percentiles.items()
        )
    )


def _locate_rank_buckets(histogram: DataFrame, group_col: str) -> DataFrame:
    """Find the bucket (`range`) containing each target rank (`place`), and the rank within it."""
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(group_col, "percent").orderBy("range")
    )
    return (
        histogram.withColumn("place", F.col("place") - cumulative_count + F.col("rows"))
        .filter(F.col("place").between(1, F.col("rows")))
        .select(group_col, "percent", "place", "range")
    )
