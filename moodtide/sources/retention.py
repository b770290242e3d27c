"""Downsample old minute rows to hourly rows, and read the history across both grains.

Each hourly row stores exact sums and the minutes it covers, so every minute is counted exactly
once. A new minute backfilled into a downsampled hour is merged into it. A minute that is already
covered is skipped, whether it comes from an interrupted run or a repeated backfill.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from moodtide import schemas
from moodtide.functions import clock
from moodtide.functions.means import weighted_mean_from_points, points
from moodtide.functions.scores import SCORES
from moodtide.sources.tables import KeyedTable, TableSpec

logger = logging.getLogger(__name__)

DOWNSAMPLED = TableSpec(
    "downsampled_history",
    schemas.record(
        keyword=schemas.STRING,
        day=schemas.STRING,
        hour=schemas.LONG,
        count=schemas.LONG,
        sentiment_points=schemas.LONG,
        weighted_points=schemas.LONG,
        covered=ArrayType(schemas.INT),
    ),
    ("keyword", "day", "hour"),
)

_HOUR_KEY = list(DOWNSAMPLED.key)
_SUM_COLUMNS = ("count", "sentiment_points", "weighted_points")


def downsample(
    history: KeyedTable, hourly_table: KeyedTable, minute_days: int = 2
) -> list[str]:
    """Roll up minute rows older than the latest `minute_days` calendar days into `hourly_table`.

    Hourly rows are written before any minute rows are deleted. A downsampled minute loses its
    individual values and can no longer be corrected; later writes for it are skipped with a
    warning. Returns the downsampled days.
    """
    days = history.days()
    expired_days = [
        day for day in days if day <= clock.shift_day(days[-1], -minute_days)
    ]
    if expired_days:
        is_expired = F.col("day").isin(expired_days)
        existing_hours = hourly_table.read().filter(is_expired)
        minute_df = _with_coverage(history.read().filter(is_expired), existing_hours)
        if set(expired_days) & set(hourly_table.days()) and (
            duplicate_count := minute_df.filter("is_covered").count()
        ):
            logger.warning(
                "skipping %d minutes that their hours already cover", duplicate_count
            )
        new_minutes = minute_df.filter("NOT is_covered").withColumn(
            "covered", F.array("second")
        )
        covered = F.sort_array(F.flatten(F.collect_list("covered"))).alias("covered")
        affected_hours = existing_hours.join(new_minutes, _HOUR_KEY, "left_semi")
        hourly_table.load(
            _aggregate_by_hour(
                affected_hours.union(new_minutes.select(*affected_hours.columns)),
                covered,
            )
        )
        history.rewrite(expired_days, lambda df: df.filter(~is_expired))
    return expired_days


def hourly_report(history: KeyedTable, hourly_table: KeyedTable) -> DataFrame:
    """Aggregate both grains by keyword and hour, latest hour first.

    `grain` is `hour` for downsampled hours and `minute` otherwise.
    """
    report = _aggregate_by_hour(
        _union_grains(history, hourly_table), F.min("grain").alias("grain")
    )
    return report.orderBy(F.desc("hour"), "keyword").select(
        "keyword", clock.hour_key("hour").alias("datetime"), "count", *SCORES, "grain"
    )


def read_both_grains(history: KeyedTable, hourly_table: KeyedTable) -> DataFrame:
    """Read the full history at the finest `grain` available for each hour: `hour` or `minute`."""
    combined_df = _union_grains(history, hourly_table)
    hourly_df = _aggregate_by_hour(
        combined_df.filter("grain = 'hour'"), F.min("grain").alias("grain")
    )
    columns = "keyword", "timestamp", "grain", "count", *SCORES
    minute_df = combined_df.filter("grain = 'minute'").select(*columns)
    return minute_df.union(
        hourly_df.withColumnRenamed("hour", "timestamp").select(*columns)
    )


def _union_grains(history: KeyedTable, hourly_table: KeyedTable) -> DataFrame:
    """Union hourly rows with uncovered minute rows, labeling each with the `grain` of its hour."""
    history = history.listed()
    hourly_table = hourly_table.listed()
    overlapping_days = sorted(set(hourly_table.days()) & set(history.days()))
    minute_df = _with_coverage(
        history.read(), hourly_table.read().filter(F.col("day").isin(overlapping_days))
    )
    combined_df = minute_df.filter("NOT is_covered").unionByName(
        hourly_table.read(), allowMissingColumns=True
    )
    return combined_df.withColumn(
        "grain", F.when(F.isnull("covered"), "minute").otherwise("hour")
    )


def _with_coverage(minute_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Add `hour`, `second` (offset in the hour), score points and `is_covered` to minute rows."""
    enriched_df = minute_df.withColumns(
        {
            "hour": clock.floor_to("timestamp", clock.HOUR),
            "second": F.pmod("timestamp", F.lit(clock.HOUR)).cast("int"),
            **{f"{score}_points": points(score) for score in SCORES},
        }
    )
    is_covered = F.coalesce(F.array_contains("covered", F.col("second")), F.lit(False))
    joined_df = enriched_df.join(
        hourly_df.select(*_HOUR_KEY, "covered"), _HOUR_KEY, "left"
    )
    return joined_df.withColumn("is_covered", is_covered)


def _aggregate_by_hour(df: DataFrame, extra_agg: Column) -> DataFrame:
    totals = df.groupBy(*_HOUR_KEY).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS), extra_agg
    )
    return totals.withColumns(
        {score: weighted_mean_from_points(f"{score}_points") for score in SCORES}
    )
