"""Decode raw messages into typed rows, per-minute averages and the hourly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators import buckets, messages, reports
from moodtide.sources.datasets import read_table
from moodtide.sources.maintenance import quarantine
from moodtide.sources.store import Store


def messages_to_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's hourly sentiment directly from the raw log, newest first."""
    return reports.hourly_series(minute_sentiment(spark, data_dir))


def minute_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build history rows from the log in a single batch pass, without a store."""
    return buckets.build_history_rows(read_table(spark, data_dir, "messages"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the full log into typed columns, adding each message's minute, hour and day."""
    return messages.flatten_messages(read_table(spark, data_dir, "messages"))


def message_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the messages into one row per sentence."""
    return messages.explode_sentences(read_table(spark, data_dir, "messages")).drop(
        "ts"
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that are invalid for a target table and return them with the reason."""
    table = quarantine(Store.scratch(spark), read_table(spark, data_dir, "messages"))
    return table.read().select(
        "shard", "shard_offset", "target", "reason", "key", "value"
    )
