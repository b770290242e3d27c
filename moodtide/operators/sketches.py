"""Approximate aggregations using mergeable sketches, to avoid shuffling raw rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions import clock
from moodtide.functions.text import normalize_tags
from moodtide.operators.messages import (
    message_day,
    decode_valid_messages,
    decode_with_valid_sentiment,
)
from moodtide.operators.tracks import match_tracks

# 2^14 HyperLogLog registers: a standard error of 0.8%, in at most 16 KB.
HLL_BITS = 14
# A quantile's rank error is at most 0.1% of its group's row count.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
ALL = "*"

_MERGE_GROUPS = 256


def estimate_distinct_authors(posts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count matching `posts` exactly and estimate distinct `authors`, per track and day."""
    author_count = F.hll_sketch_estimate(F.hll_sketch_agg("author_id", HLL_BITS))
    return (
        match_tracks(posts, tracks)
        .groupBy(
            "keyword", clock.floor_to(F.unix_seconds("ts"), clock.DAY).alias("day")
        )
        .agg(F.count("*").alias("posts"), author_count.alias("authors"))
        .withColumn("day", clock.day_key("day"))
    )


def post_summaries(messages: DataFrame) -> DataFrame:
    """Count keyed `messages` and build an HLL `sketch` of their keys, per keyword and day."""
    # Hash the key first, because HLL sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("key"), HLL_BITS)
    return (
        decode_valid_messages(messages.filter(F.isnotnull("key")))
        .groupBy("keyword", message_day().alias("day"))
        .agg(F.count("*").alias("messages"), sketch.alias("sketch"))
    )


def estimate_distinct_posts(summaries: DataFrame) -> DataFrame:
    """Roll up `post_summaries` to the `keyword_day`, `keyword`, `day` and `all` levels."""
    level = F.get(
        F.lit(["keyword_day", "keyword", "day", "all"]), F.grouping_id().cast("int")
    )
    return (
        summaries.cube("keyword", "day")
        .agg(
            level.alias("level"),
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("posts"),
        )
        .fillna(ALL, ["keyword", "day"])
        .select("level", "keyword", "day", "messages", "posts")
    )


def estimate_sentiment_quantiles(messages: DataFrame) -> DataFrame:
    """Compute the exact sentiment range and approximate `QUANTILES` per keyword and day."""
    quantiles = F.percentile_approx(
        "sentiment", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        decode_with_valid_sentiment(messages)
        .groupBy("keyword", message_day().alias("day"))
        .agg(
            F.count("*").alias("messages"),
            F.min("sentiment").alias("lowest"),
            F.max("sentiment").alias("highest"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_frequent_tags(
    posts: DataFrame, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return all tags with a relative frequency of at least `support`, none below `support - error`.

    `uses` is off by less than `error` times the exact `total`. Each task keeps a fixed number of
    counters (a Misra-Gries sketch), and the sketches are merged in two stages.
    """
    # The sketch error is at most 3.5 / num_counters of the total and must stay below `error` / 2.
    num_counters = math.ceil(10 / error)
    max_results = math.ceil(1 / (support - error))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("tag"), F.lit(num_counters)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_tags = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_results)
    )
    return (
        posts.select(F.explode(normalize_tags("hashtags")).alias("tag"))
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(F.count("*").alias("total"), sketch.alias("sketch"))
        # Spark cannot merge zero sketches. Grouping by a constant yields no rows for empty input.
        .groupBy(F.lit(ALL))
        .agg(F.sum("total").alias("total"), merged.alias("sketch"))
        .select(F.inline(top_tags).alias("tag", "uses"), "total")
        .filter(F.col("uses") >= (support - error / 2) * F.col("total"))
    )
