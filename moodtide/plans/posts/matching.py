"""Match posts to tracks and filter them for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.functions.text import clean
from moodtide.operators import posts, sketches
from moodtide.operators.tracks import match_tracks
from moodtide.sources.datasets import read_table


def track_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post and matching track, with the matched phrase."""
    matches = match_tracks(*_read_posts_and_tracks(spark, data_dir))
    return matches.select("id", "keyword", "phrase")


def eligible_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original English posts with the cleaned text used as model input."""
    eligible = posts.filter_eligible_posts(read_table(spark, data_dir, "posts"))
    return eligible.select("id", "ts", "text", clean("text").alias("cleaned"))


def post_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each track's matching posts each filter drops before scoring."""
    return posts.compute_filter_funnel(*_read_posts_and_tracks(spark, data_dir))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per track and day."""
    return sketches.estimate_distinct_authors(*_read_posts_and_tracks(spark, data_dir))


def _read_posts_and_tracks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "tracks")
