"""Health checks for the services that write the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators import audits
from moodtide.sources.datasets import read_table


def track_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each keyword's status (active, silent, never seen or retired) and latest record."""
    tracks = read_table(spark, data_dir, "tracks")
    return audits.track_statuses(tracks, read_table(spark, data_dir, "keyword_history"))


def history_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of ten minutes or more in the history, and the backlog after each."""
    return audits.find_outages(read_table(spark, data_dir, "keyword_history"))
