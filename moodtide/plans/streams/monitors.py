"""Auxiliary streaming jobs: late data, deduplication, windows, bursts, alerts and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.functions import clock
from moodtide.sources.datasets import stream_table
from moodtide.sources.store import Store
from moodtide.streaming import (
    alerts,
    bursts,
    closing,
    predictions,
    resends,
    sliding,
    trending,
)
from moodtide.streaming.runner import wait_for


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history that finalizes each minute after two minutes and counts late messages."""
    store = Store.scratch(spark)
    wait_for(
        closing.start_closing_history(stream_table(spark, data_dir, "messages"), store)
    )
    return closing.read_with_late_counts(store)


def stream_sentiment_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history from messages deduplicated by keyword and post."""
    store = Store.scratch(spark)
    messages = stream_table(spark, data_dir, "messages")
    wait_for(resends.start_history_without_resends(messages, store))
    return store.history.read()


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per keyword over 15-minute windows that slide every five minutes."""
    store = Store.scratch(spark)
    wait_for(
        sliding.start_sliding_windows(stream_table(spark, data_dir, "messages"), store)
    )
    return store.table(sliding.WINDOWS).read().select(*sliding.WINDOW.names)


def stream_keyword_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-keyword sessions of at least five messages, using a two-minute session gap."""
    store = Store.scratch(spark)
    wait_for(bursts.start_bursts(stream_table(spark, data_dir, "messages"), store))
    return store.table(bursts.BURSTS).read().drop("day")


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time a keyword's sentiment stays negative for at least three minutes."""
    store = Store.scratch(spark)
    wait_for(alerts.start_alerts(stream_table(spark, data_dir, "messages"), store))
    return store.table(alerts.ALERTS).read().drop("day")


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten hashtags by hour-over-hour growth."""
    store = Store.scratch(spark)
    wait_for(trending.start_trending(stream_table(spark, data_dir, "posts"), store))
    trends = store.table(trending.TRENDS).read()
    hour = clock.hour_key("hour").alias("datetime")
    return trends.select(hour, "rank", "tag", "posts", "previous")


def stream_join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts by joining them to external model predictions that arrive within ten minutes."""
    feed, post_predictions = (
        stream_table(spark, data_dir, name) for name in ("posts", "post_predictions")
    )
    store = Store.scratch(spark)
    wait_for(predictions.start_prediction_join(feed, post_predictions, store))
    return predictions.read_joined_posts(store)
