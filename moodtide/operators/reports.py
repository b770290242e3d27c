"""The standard reports over the minute history: series, rollups, chart tables and the snapshot."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.functions import clock
from moodtide.functions.means import weighted_mean_from_points, points
from moodtide.functions.scores import SCORES


def roll_up(history: DataFrame, period: Column) -> DataFrame:
    """Aggregate the total `count` and count-weighted mean scores per keyword and period.

    The weights apply to the stored minute means. A minute without a score still counts toward the
    denominator. `sentiment_points` and `weighted_points` hold the exact numerators.
    """
    return (
        history.groupBy("keyword", period)
        .agg(
            F.sum("count").alias("count"),
            *(F.sum(points(score)).alias(f"{score}_points") for score in SCORES),
        )
        .withColumns(
            {score: weighted_mean_from_points(f"{score}_points") for score in SCORES}
        )
    )


def roll_up_hourly(history: DataFrame) -> DataFrame:
    """Apply `roll_up` per clock hour. `hour` is the hour's start in epoch seconds."""
    return roll_up(history, clock.floor_to("timestamp", clock.HOUR).alias("hour"))


def minute_series(history: DataFrame) -> DataFrame:
    """Return every stored minute with a formatted `datetime`, newest first."""
    return history.orderBy(F.desc("timestamp"), "keyword").select(
        "keyword",
        clock.format_datetime("timestamp").alias("datetime"),
        F.col("count").cast("long"),
        *(F.col(score).cast("double") for score in SCORES),
    )


def hourly_series(history: DataFrame) -> DataFrame:
    """Return the count and scores per keyword and hour, newest first."""
    return (
        roll_up_hourly(history)
        .orderBy(F.desc("hour"), "keyword")
        .select("keyword", clock.hour_key("hour").alias("datetime"), "count", *SCORES)
    )


def minute_chart(history: DataFrame, keywords: Mapping[str, str]) -> DataFrame:
    """Return one row per stored minute, with two columns for each charted keyword.

    `keywords` maps a label to its keyword; the columns are `<label>_sentiment` and
    `<label>_weighted`. A minute in which only other keywords were active yields a row of nulls.
    """
    chart = pivot(history, "timestamp", keywords)
    return chart.withColumn("datetime", clock.format_datetime("datetime"))


def hourly_chart(history: DataFrame, keywords: Mapping[str, str]) -> DataFrame:
    """Build the hourly version of `minute_chart`. Uncharted keywords are rolled up as one group."""
    charted_keyword = F.when(
        F.col("keyword").isin(list(keywords.values())), F.col("keyword")
    )
    hourly = roll_up_hourly(history.withColumn("keyword", charted_keyword))
    return pivot(hourly, "hour", keywords).withColumn(
        "datetime", clock.hour_key("datetime")
    )


def pivot(series: DataFrame, time_col: str, keywords: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per `time_col` (as `datetime`), with both scores of each labeled keyword."""
    score_cols = {
        f"{label}_{score}": F.when(
            F.col("keyword") == keyword, F.col(score).cast("double")
        )
        for label, keyword in keywords.items()
        for score in SCORES
    }
    by_time = series.groupBy(F.col(time_col).alias("datetime"))
    return by_time.agg(*(F.sum(expr).alias(name) for name, expr in score_cols.items()))


def latest_timestamp(history: DataFrame) -> Column:
    """Return the maximum `timestamp` as a scalar subquery."""
    return history.select(F.max("timestamp")).scalar()


def snapshot(history: DataFrame, as_of: int | None = None) -> DataFrame:
    """Return the rows for one minute, by default the latest. Keywords inactive in it are omitted."""
    minute = latest_timestamp(history) if as_of is None else F.lit(as_of)
    return history.filter(F.col("timestamp") == minute).select(
        *schemas.CURRENT.names, F.col("timestamp").alias("as_of")
    )


def snapshot_records(current: DataFrame) -> DataFrame:
    """Format the current table for clients, casting the scores to doubles."""
    return current.select(
        "keyword", *(F.col(score).cast("double") for score in SCORES), "count"
    )
