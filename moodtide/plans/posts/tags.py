"""Hashtag analysis jobs over the post feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators import hashtags, posts, sketches
from moodtide.plans.inputs import TEA
from moodtide.sources.datasets import read_table


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each hashtag occurrence from the feed's tag list, falling back to the post text."""
    return posts.explode_hashtags(read_table(spark, data_dir, "posts"))


def approx_frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that account for at least 0.5% of all occurrences, using bounded memory."""
    return sketches.estimate_frequent_tags(read_table(spark, data_dir, "posts"))


def hashtag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tag to a topic, a group of tags linked by frequent co-occurrence."""
    return hashtags.topics(read_table(spark, data_dir, "posts"))


def track_term_suggestions(
    spark: SparkSession, data_dir: str, start: str = TEA
) -> DataFrame:
    """Suggest terms to add to a track by scoring all tags on their relatedness to the tag `start`."""
    return hashtags.rank_related_tags(read_table(spark, data_dir, "posts"), start)
