"""Transform messages into history rows (scores per keyword and minute) and archive rows (texts)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.functions import clock
from moodtide.functions.means import rounded_mean
from moodtide.functions.scores import SCORES
from moodtide.operators.messages import arrival, for_archive, for_history
from moodtide.operators.relational import first_per_key


def aggregate_by_window(
    decoded: DataFrame,
    *aggregates: Column,
    length: int = clock.MINUTE,
    slide: int | None = None,
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by keyword and window of `length` seconds.

    `timestamp` and `day` are derived from the window end. Partial aggregation runs before the
    shuffle, so a burst on a hot keyword costs no more than any other traffic.
    """
    window = F.window("ts", f"{length} seconds", f"{slide or length} seconds")
    return (
        decoded.groupBy("keyword", window)
        .agg(*aggregates)
        .withColumn("timestamp", F.unix_seconds("window.end"))
        .withColumn("day", clock.day_key("timestamp"))
        .drop("window")
    )


def score_aggregates() -> list[Column]:
    """Return aggregate expressions for both mean scores and `count`.

    Messages with a null key contribute to the means but not to the count.
    """
    return [
        *(rounded_mean(score).alias(score) for score in SCORES),
        F.count("key").alias("count"),
    ]


def aggregate_mean_scores(
    decoded: DataFrame, interval: int = clock.MINUTE
) -> DataFrame:
    """Aggregate decoded, validated messages into history rows."""
    return (
        aggregate_by_window(decoded, *score_aggregates(), length=interval)
        .withColumn("count", F.col("count").cast("int"))
        .select(*schemas.HISTORY.names)
    )


def build_history_rows(messages: DataFrame, interval: int = clock.MINUTE) -> DataFrame:
    """Build history rows from raw messages."""
    return aggregate_mean_scores(for_history(messages), interval)


def build_archive_rows(messages: DataFrame, interval: int = clock.MINUTE) -> DataFrame:
    """Build archive rows deduplicated by post and day, keeping the last message to arrive.

    `_arrival` is included so the archive can also resolve conflicts between batches.
    """
    bucket_end = clock.bucket_end("ts", interval)
    archive_rows = for_archive(messages, "text").select(
        clock.day_key(bucket_end).alias("day"),
        clock.format_datetime(bucket_end).alias("timestamp"),
        "id",
        "keyword",
        "text",
        arrival().alias("_arrival"),
    )
    return first_per_key(archive_rows, ["id", "day"], [F.desc("_arrival")])
