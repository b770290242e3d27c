"""Drill-down reports on posts, classes, tags, words, sentiment distribution and keyword overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators import highlights, rivals, sketches
from moodtide.session import save, scratch_folder
from moodtide.sources.datasets import read_table


def extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and five most negative posts per keyword and day."""
    return highlights.get_most_extreme_posts(read_table(spark, data_dir, "messages"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentences by class and posts with mixed sentiment, per keyword and day."""
    return highlights.count_sentence_classes(read_table(spark, data_dir, "messages"))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags per keyword, with their sentiment."""
    return highlights.get_top_tags(read_table(spark, data_dir, "messages"))


def telling_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's ten most distinctive words for each of positive and negative sentiment."""
    return highlights.telling_words(read_table(spark, data_dir, "messages"))


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of keywords that have posts in common."""
    return rivals.compute_post_overlap(read_table(spark, data_dir, "messages"))


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of post sentiment per keyword and day."""
    return sketches.estimate_sentiment_quantiles(
        read_table(spark, data_dir, "messages")
    )


def approx_distinct_posts_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a sketch per keyword and day, then estimate distinct posts at every rollup level."""
    summaries = sketches.post_summaries(read_table(spark, data_dir, "messages"))
    stored = save(summaries, output or scratch_folder(spark, "post-summaries"), "day")
    return sketches.estimate_distinct_posts(stored)
