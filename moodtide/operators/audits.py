"""Pipeline health checks: idle tracks, outages, lost messages, score mismatches and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions import clock
from moodtide.functions.scores import (
    SCORE_PLACES,
    SCORES,
    is_valid_class,
    is_matrix,
    post_weighted_sentiment,
    published_sentiment,
)
from moodtide.operators.buckets import aggregate_by_window
from moodtide.operators.messages import decode, for_history
from moodtide.operators.percentiles import exact_percentiles
from moodtide.operators.relational import with_column_no_pushdown, with_previous_value
from moodtide.operators.reports import latest_timestamp
from moodtide.session import materialize


def track_statuses(
    tracks: DataFrame, history: DataFrame, silent_after: int = clock.HOUR
) -> DataFrame:
    """Return the latest history values and `status` of every configured or stored keyword."""
    producer_counts = tracks.groupBy("keyword").agg(F.count("*").alias("producers"))
    latest_records = history.groupBy("keyword").agg(
        F.max("timestamp").alias("last_timestamp"),
        *(F.max_by(name, "timestamp").alias(name) for name in (*SCORES, "count")),
    )
    status = (
        F.when(F.isnull("producers"), "retired")
        .when(F.isnull("last_timestamp"), "never_seen")
        .when(
            F.col("last_timestamp") < latest_timestamp(history) - silent_after, "silent"
        )
        .otherwise("active")
    )
    return producer_counts.join(latest_records, "keyword", "full").select(
        "keyword",
        F.coalesce("producers", F.lit(0)).alias("producers"),
        status.alias("status"),
        "last_timestamp",
        *SCORES,
        "count",
    )


def find_outages(history: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Find gaps of at least `min_minutes` in the history, with the volume before and after each."""
    minute_counts = history.groupBy("timestamp").agg(F.sum("count").alias("count"))
    record = F.struct("timestamp", "count")
    gap_minutes = (F.col("timestamp") - F.col("before.timestamp")) / clock.MINUTE - 1
    return (
        with_previous_value(minute_counts, "before", record, "timestamp", clock.DAY)
        .filter(gap_minutes >= min_minutes)
        .select(
            (F.col("before.timestamp") + clock.MINUTE).alias("first_missing"),
            (F.col("timestamp") - clock.MINUTE).alias("last_missing"),
            gap_minutes.cast("long").alias("minutes"),
            F.col("before.count").alias("count_before"),
            F.col("count").alias("count_after"),
        )
    )


def compare_replay_counts(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Compare the `stored` count of each minute with the count `replayed` from the log.

    The audit covers the range from the first minute in the log to the last minute in the history.
    """
    messages_in_range = messages.filter(
        clock.bucket_end("ts") <= latest_timestamp(history)
    )
    counts = aggregate_by_window(
        for_history(messages_in_range), F.count("key").alias("replayed")
    )
    replayed = materialize(counts.drop("day"), "replayed")
    stored = history.filter(
        F.col("timestamp") >= replayed.select(F.min("timestamp")).scalar()
    )
    stored = stored.select(
        "keyword", "timestamp", F.col("count").cast("long").alias("stored")
    )
    status = (
        F.when(F.isnull("stored"), "not_stored")
        .when(F.isnull("replayed"), "not_in_log")
        .when(F.col("stored") < F.col("replayed"), "lost")
        .when(F.col("stored") > F.col("replayed"), "recounted")
        .otherwise("equal")
    )
    return stored.join(replayed, ["keyword", "timestamp"], "full").withColumn(
        "status", status
    )


def find_score_mismatches(messages: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Find messages with invalid sentences, or whose published and recomputed scores differ."""
    is_valid = F.forall(
        "sentences", lambda s: is_valid_class(s["index"]) & is_matrix(s["matrix"])
    )
    expected = F.struct(
        F.round(published_sentiment("sentences"), SCORE_PLACES).alias("sentiment"),
        F.round(post_weighted_sentiment("sentences.matrix"), SCORE_PLACES).alias(
            "weighted"
        ),
    )
    decoded = decode(messages, *SCORES, "sentences").filter(F.size("sentences") > 0)
    decoded = decoded.dropna(subset=SCORES)
    decoded = with_column_no_pushdown(decoded, "expected", F.when(is_valid, expected))
    error = F.greatest(
        *(F.abs(F.col(score) - F.col("expected")[score]) for score in SCORES)
    )
    problem = F.when(F.isnull("expected"), "bad_sentence").when(
        error > tolerance, "wrong_score"
    )
    return decoded.select(
        "shard",
        "shard_offset",
        problem.alias("problem"),
        *SCORES,
        *(F.col("expected")[score].alias(f"expected_{score}") for score in SCORES),
    ).filter(F.isnotnull("problem"))


def delays(messages: DataFrame) -> DataFrame:
    """Compute exact delay statistics in seconds for each arrival hour.

    `shifted` counts messages whose arrival time and event time fall in different minute buckets.
    """
    hour = clock.floor_to(F.unix_seconds("arrived_at"), clock.HOUR)
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("ts")
    is_shifted = clock.bucket_end("arrived_at") != clock.bucket_end("ts")
    frequencies = materialize(
        messages.filter(F.isnotnull("ts"))
        .groupBy(hour.alias("hour"), delay_micros.alias("value"))
        .agg(F.count("*").alias("rows"), F.count_if(is_shifted).alias("shifted")),
        "delays",
    )
    percentiles = {"median_delay": 50, "p99_delay": 99}
    totals = frequencies.groupBy("hour").agg(
        F.sum("rows").alias("messages"),
        F.sum("shifted").alias("shifted"),
        F.max("value").alias("max_delay"),
    )
    return totals.join(
        exact_percentiles(frequencies, "hour", percentiles), "hour"
    ).select(
        clock.hour_key("hour").alias("datetime"),
        "messages",
        "shifted",
        *(
            (F.col(name) / clock.MICROS_PER_SECOND).alias(name)
            for name in (*percentiles, "max_delay")
        ),
    )
