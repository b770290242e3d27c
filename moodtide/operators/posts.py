"""Filter posts for scoring and extract their hashtags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.text import hashtags
from moodtide.operators.tracks import match_tracks

LANGUAGE = "en"
OUTCOMES = ("incomplete", "retweets", "other_language", "kept")


def filter_eligible_posts(posts: DataFrame, language: str = LANGUAGE) -> DataFrame:
    """Keep the posts eligible for scoring: non-retweets with non-null text in `language`."""
    return posts.filter(
        F.isnotnull("text") & ~F.col("is_retweet") & _is_language(language)
    )


def _is_language(language: str) -> Column:
    return F.lower("lang") == language.lower()


def compute_filter_funnel(
    posts: DataFrame, tracks: DataFrame, language: str = LANGUAGE
) -> DataFrame:
    """Count each track's matching posts, in total and for each of `OUTCOMES`."""
    outcome = (
        F.when(F.isnull("is_retweet") | F.isnull("lang"), "incomplete")
        .when(F.col("is_retweet"), "retweets")
        .when(~_is_language(language), "other_language")
        .otherwise("kept")
    )
    matched = match_tracks(posts, tracks).select("keyword", outcome.alias("outcome"))
    return (
        matched.unionByName(tracks.select("keyword"), allowMissingColumns=True)
        .groupBy("keyword")
        .agg(
            F.count("outcome").alias("matched"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES),
        )
    )


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """Return one row per tag occurrence. `extracted` flags the tags parsed from the text."""
    return posts.select(
        "id",
        F.posexplode(hashtags("hashtags", "text")).alias("position", "tag"),
        F.isnull("hashtags").alias("extracted"),
    )
