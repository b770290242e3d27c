"""Data quality checks on the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators import audits
from moodtide.sources.datasets import read_table


def message_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose published scores differ from those recomputed from their sentences."""
    return audits.find_score_mismatches(read_table(spark, data_dir, "messages"))


def message_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message arrival latency by hour."""
    return audits.delays(read_table(spark, data_dir, "messages"))


def history_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored minute counts with the log to detect data loss and double counting."""
    history = read_table(spark, data_dir, "keyword_history")
    return audits.compare_replay_counts(
        read_table(spark, data_dir, "messages"), history
    )
