"""Volume and sentiment trends for individual keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators import highlights, segments, trends
from moodtide.sources.datasets import read_table


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's daily volume and scores, with day-over-day changes."""
    return trends.compute_daily_changes(read_table(spark, data_dir, "keyword_history"))


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's scores over a trailing one-hour window for every stored minute."""
    return trends.compute_rolling_scores(read_table(spark, data_dir, "keyword_history"))


def smoothed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an EWMA of each keyword's minute-level sentiment with a 15-minute half-life."""
    return trends.compute_sentiment_ewma(read_table(spark, data_dir, "keyword_history"))


def dense_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly report with sentiment forward-filled into missing hours."""
    return trends.forward_fill_hours(read_table(spark, data_dir, "keyword_history"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a keyword's volume is far above its trailing 24-hour baseline."""
    return trends.detect_spikes(read_table(spark, data_dir, "keyword_history"))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each keyword's volume and sentiment by hour of day."""
    return trends.aggregate_by_hour_of_day(
        read_table(spark, data_dir, "keyword_history")
    )


def sentiment_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each keyword's history at sentiment change points."""
    return segments.segment_by_change_points(
        read_table(spark, data_dir, "keyword_history")
    )


def peak_minute_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived posts from the highest-volume minute of each keyword and day."""
    archive = read_table(spark, data_dir, "post_archive")
    return highlights.get_peak_minute_posts(
        read_table(spark, data_dir, "keyword_history"), archive
    )
