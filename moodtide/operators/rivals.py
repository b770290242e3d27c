"""Compare keywords with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions import clock
from moodtide.operators.cooccurrence import count_pairs, deduplicate_groups
from moodtide.operators.messages import for_archive
from moodtide.operators.relational import skew_join, with_previous_value
from moodtide.operators.reports import roll_up_hourly
from moodtide.session import materialize


def compute_volume_shares(history: DataFrame) -> DataFrame:
    """Compute each keyword's `share` of hourly volume and its hourly `rank`; ties share a rank.

    To avoid sorting all of an hour's keywords, ranks are computed from its distinct counts, of
    which there are at most about sqrt(2 * volume).
    """
    volumes = roll_up_hourly(history).select("keyword", "hour", "count")
    hour_window = Window.partitionBy("hour")
    num_higher = F.sum("keywords").over(hour_window.orderBy(F.desc("count"))) - F.col(
        "keywords"
    )
    total = F.sum(F.col("count") * F.col("keywords")).over(hour_window)
    rankings = (
        volumes.groupBy("hour", "count")
        .agg(F.count("*").alias("keywords"))
        .withColumns(
            {
                "share": F.try_divide("count", total),
                "rank": (num_higher + 1).cast("int"),
            }
        )
    )
    return skew_join(volumes, rankings, ["hour", "count"]).select(
        "keyword", clock.hour_key("hour").alias("datetime"), "count", "share", "rank"
    )


def compare_keyword_sentiment(
    history: DataFrame, keyword_a: str, keyword_b: str
) -> DataFrame:
    """Return the sentiment gap and leader for each hour in which both keywords have a sentiment."""

    def get_hourly_stats(keyword: str, alias: str) -> DataFrame:
        points = F.col("sentiment_points").cast("decimal(19,0)").alias("points")
        return _hours_with_sentiment(
            history.filter(F.col("keyword") == keyword)
        ).select("hour", F.struct("sentiment", "count", points).alias(alias))

    # Cross-multiplying compares the two means without rounding them.
    scaled_diff = F.col("a.points") * F.col("b.count") - F.col("b.points") * F.col(
        "a.count"
    )
    hourly = (
        get_hourly_stats(keyword_a, "a")
        .join(get_hourly_stats(keyword_b, "b"), "hour")
        .select(
            "hour",
            (F.col("a.sentiment") - F.col("b.sentiment")).alias("gap"),
            F.when(scaled_diff > 0, keyword_a)
            .when(scaled_diff < 0, keyword_b)
            .alias("leader"),
        )
    )
    return with_previous_value(
        hourly, "before", "leader", "hour", 30 * clock.DAY
    ).select(
        clock.hour_key("hour").alias("datetime"),
        "gap",
        "leader",
        F.coalesce(F.col("leader") != F.col("before"), F.lit(False)).alias(
            "lead_changed"
        ),
    )


def compute_correlations(
    history: DataFrame, base_keyword: str, min_hours: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of each other keyword's hourly sentiment with `base_keyword`.

    The correlation is null if either series is constant over their overlapping hours.
    """
    is_base = F.col("keyword") == base_keyword
    base_hours = _hours_with_sentiment(history.filter(is_base)).selectExpr(
        "hour", "sentiment AS base"
    )
    both_vary = (F.min("sentiment") < F.max("sentiment")) & (
        F.min("base") < F.max("base")
    )
    pearson = F.try_divide(
        F.covar_pop("sentiment", "base"),
        F.stddev_pop("sentiment") * F.stddev_pop("base"),
    )
    return (
        skew_join(_hours_with_sentiment(history.filter(~is_base)), base_hours, ["hour"])
        .groupBy("keyword")
        .agg(
            F.count("*").alias("hours"), F.when(both_vary, pearson).alias("correlation")
        )
        .filter(F.col("hours") >= min_hours)
    )


def _hours_with_sentiment(history: DataFrame) -> DataFrame:
    return roll_up_hourly(history).filter(F.isnotnull("sentiment"))


def compute_post_overlap(messages: DataFrame) -> DataFrame:
    """Compute the shared post count and Jaccard index for each pair of co-occurring keywords."""
    memberships = for_archive(messages).select(
        F.col("id").alias("group"), F.col("keyword").alias("item")
    )
    memberships = materialize(memberships.distinct(), "keyword-posts")
    post_counts = memberships.groupBy("item").agg(F.count("*").alias("posts"))
    pairs = count_pairs(
        skew_join(deduplicate_groups(memberships), post_counts, ["item"])
    )
    union_size = F.col("posts_a") + F.col("posts_b") - F.col("shared")
    return pairs.select(
        F.col("a").alias("keyword_a"),
        F.col("b").alias("keyword_b"),
        "shared",
        "posts_a",
        "posts_b",
        (F.col("shared") / union_size).alias("jaccard"),
    )
