"""Forecast each keyword's hourly volume a day ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions import clock
from moodtide.operators.relational import collect_min_max
from moodtide.operators.reports import roll_up_hourly
from moodtide.session import materialize

_NEARBY_HOUR_OFFSETS = (-clock.HOUR, 0, clock.HOUR)


def forecast_day(volumes: DataFrame, start: int) -> DataFrame:
    """Return a `forecast` and a `baseline` per keyword and `hour` for the 24 hours from `start`.

    `volumes` has a `count` per keyword and `hour`; only hours before `start` are used. The forecast
    is the median count at the same time of day, plus or minus one hour, over all earlier days. The
    median is robust to bursts and backlogs. The baseline is the keyword's mean hourly count since
    its first hour.
    """
    past_volumes = volumes.filter(F.col("hour") < start)
    histograms = (
        past_volumes.withColumn("offset", F.explode(F.lit(list(_NEARBY_HOUR_OFFSETS))))
        .withColumn(
            "hour", start + F.pmod(F.col("hour") + F.col("offset") - start, clock.DAY)
        )
        .groupBy("keyword", "hour", "count")
        .agg(F.count("*").alias("times"))
        .groupBy("keyword", "hour")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "times")), asc=False).alias(
                "tally"
            )
        )
    )
    elapsed_hours = (start - F.min("hour")) / clock.HOUR
    forecast_grid = (
        past_volumes.groupBy("keyword")
        .agg(
            F.min("hour").alias("since"),
            (F.sum("count") / elapsed_hours).alias("baseline"),
        )
        .withColumn(
            "hour", F.explode(F.lit(list(range(start, start + clock.DAY, clock.HOUR))))
        )
    )
    sample_size = sum(
        _count_occurrences(F.col("hour") + offset, F.col("since"), start)
        for offset in _NEARBY_HOUR_OFFSETS
    )
    return forecast_grid.join(histograms, ["keyword", "hour"], "left").select(
        "keyword",
        F.col("hour").cast("long"),
        "baseline",
        F.when(sample_size > 0, _median(sample_size))
        .otherwise(F.col("baseline"))
        .alias("forecast"),
    )


def _count_occurrences(hour: Column, since: Column, until: int) -> Column:
    """Count how often the time of day of `hour` occurs in `[since, until)`."""
    return F.ceil((until - hour) / clock.DAY) - F.ceil((since - hour) / clock.DAY)


def _median(sample_size: Column) -> Column:
    """Return the median of the descending `tally` histogram, counting missing hours as zero."""
    return (
        _count_at(F.floor((sample_size - 1) / 2)) + _count_at(F.floor(sample_size / 2))
    ) / 2


def _count_at(rank: Column) -> Column:
    def scan_bin(acc: Column, entry: Column) -> Column:
        matched_count = F.when(
            acc["ahead"].between(0, entry["times"] - 1), entry["count"]
        )
        remaining = acc["ahead"] - entry["times"]
        return F.struct(
            remaining.alias("ahead"),
            matched_count.otherwise(acc["found"]).alias("found"),
        )

    initial = F.struct(rank.alias("ahead"), F.lit(0).cast("long").alias("found"))
    return F.coalesce(F.aggregate("tally", initial, scan_bin)["found"], F.lit(0))


def backtest(history: DataFrame) -> DataFrame:
    """Forecast the last 24 hours of the history from earlier data and join the `actual` counts."""
    volumes = materialize(
        roll_up_hourly(history).select("keyword", "hour", "count"), "hourly-volumes"
    )
    _, latest_hour = collect_min_max(volumes, "hour") or (0, 0)
    start = latest_hour + clock.HOUR - clock.DAY
    return (
        forecast_day(volumes, start)
        .join(volumes.filter(F.col("hour") >= start), ["keyword", "hour"], "left")
        .select(
            "keyword",
            clock.hour_key("hour").alias("datetime"),
            F.coalesce("count", F.lit(0)).alias("actual"),
            "baseline",
            "forecast",
        )
    )


def sum_absolute_errors(backtest_results: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast, baseline and constant zero."""
    predictions = {
        "forecast": F.col("forecast"),
        "baseline": F.col("baseline"),
        "zero": F.lit(0.0),
    }
    errors = {
        name: F.abs(F.col("actual") - prediction)
        for name, prediction in predictions.items()
    }
    return backtest_results.agg(
        *(F.sum(error).alias(f"{name}_error") for name, error in errors.items())
    )
