"""Aggregate sentiment per track, computed directly from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.scores import (
    SCORE_PLACES,
    post_sentiment,
    post_weighted_sentiment,
)
from moodtide.models.base import SentenceModel
from moodtide.operators.posts import filter_eligible_posts
from moodtide.operators.relational import top_per_group
from moodtide.operators.scoring import predict_sentences
from moodtide.operators.tracks import TrackIndex, match_tracks

_MANTISSA_BITS = 53


def compute_author_balanced_sentiment(
    posts: DataFrame, tracks: DataFrame, model: SentenceModel
) -> DataFrame:
    """Average each track's scores over posts (`sentiment`) and authors (`balanced_sentiment`)."""
    index = TrackIndex.of(tracks)
    scored = (
        predict_sentences(index.candidates(filter_eligible_posts(posts)), model)
        .filter(F.size("matrices") > 0)
        .withColumn("sentiment", post_sentiment("matrices"))
    )
    author_totals = (
        index.match(scored)
        .groupBy("keyword", "author_id")
        .agg(F.count("*").alias("posts"), F.sum("sentiment").alias("total"))
    )
    return author_totals.groupBy("keyword").agg(
        F.sum("posts").alias("posts"),
        F.count("*").alias("authors"),
        (F.max("posts") / F.sum("posts")).alias("top_author_share"),
        F.round(F.sum("total") / F.sum("posts"), SCORE_PLACES).alias("sentiment"),
        F.round(F.avg(F.col("total") / F.col("posts")), SCORE_PLACES).alias(
            "balanced_sentiment"
        ),
    )


def compute_sampled_sentiment(
    posts: DataFrame,
    tracks: DataFrame,
    model: SentenceModel,
    sample_size: int = 400,
    seed: int = 0,
) -> DataFrame:
    """Estimate each track's mean `weighted` score by scoring at most `sample_size` of its posts."""
    matches = (
        match_tracks(filter_eligible_posts(posts), tracks)
        .groupBy("keyword", "id", "text")
        .agg(F.count("*").alias("copies"))
    )
    estimates = (
        predict_sentences(draw_sample(matches, sample_size, seed), model)
        .groupBy("keyword")
        .agg(
            F.count("*").alias("sampled"),
            F.avg(post_weighted_sentiment("matrices")).alias("weighted"),
        )
    )
    return (
        matches.groupBy("keyword")
        .agg(F.sum("copies").alias("posts"))
        .join(estimates, "keyword")
    )


def draw_sample(matches: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Sample up to `sample_size` rows per `keyword` without replacement.

    Each input row represents `copies` identical rows. Every copy gets an exponentially distributed
    sort key, and the smallest keys are selected. Keys are derived from a hash of the row, so the
    sample is deterministic across reruns and task retries. A row's keys are generated in ascending
    order, so only its first `sample_size` copies are needed.
    """
    key_cols = [name for name in matches.columns if name != "copies"]
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_cols, "copy"), 64 - _MANTISSA_BITS
    )
    increment = -F.log((hash_bits + 1) / 2**_MANTISSA_BITS) / (
        F.col("copies") - F.col("copy")
    )
    copy_index = F.explode(
        F.sequence(F.lit(0), F.least("copies", F.lit(sample_size)) - 1)
    )
    candidates = matches.withColumn("copy", copy_index).withColumn(
        "wait", F.sum(increment).over(Window.partitionBy(*key_cols).orderBy("copy"))
    )
    return top_per_group(candidates, ["keyword"], ["wait"], sample_size).select(
        *key_cols
    )
