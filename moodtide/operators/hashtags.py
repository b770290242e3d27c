"""Hashtag analytics: topic clustering, related tags and trending tags."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions import clock
from moodtide.operators.components import connected_components
from moodtide.operators.cooccurrence import deduplicate_groups, find_similar_pairs
from moodtide.operators.relational import skew_join, top_per_group
from moodtide.session import materialize

_STEPS_PER_CHECKPOINT = 2


def _distinct_post_tags(posts: DataFrame) -> DataFrame:
    """Return distinct pairs of post id (`group`) and tag (`item`) across all deliveries of a post."""
    post_tags = posts.select(
        F.col("id").alias("group"), F.explode("hashtags").alias("item")
    )
    post_tags = post_tags.filter(F.isnotnull("item")).withColumn(
        "item", F.lower("item")
    )
    return materialize(post_tags.distinct(), "tagged-posts")


def topics(
    posts: DataFrame, min_shared: int = 2, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Cluster tags into topics using the connected components of the co-occurrence graph.

    Two tags are linked if they co-occur in at least `min_shared` posts and their Jaccard index is
    at least `min_jaccard`. Each topic is named after its lexicographically smallest tag.
    """
    post_tags = _distinct_post_tags(posts)
    tag_counts = materialize(
        post_tags.groupBy("item").agg(F.count("*").alias("posts")), "tags"
    )
    candidates = skew_join(
        post_tags, tag_counts.filter(F.col("posts") >= min_shared), ["item"]
    )
    roots = connected_components(
        find_similar_pairs(deduplicate_groups(candidates), min_shared, min_jaccard)
    )
    tag_topics = tag_counts.join(
        roots.withColumnRenamed("node", "item"), "item", "left"
    ).select(
        F.col("item").alias("tag"), F.coalesce("root", "item").alias("topic"), "posts"
    )
    non_root_counts = roots.groupBy(F.col("root").alias("topic")).agg(
        F.count("*").alias("others")
    )
    return skew_join(tag_topics, non_root_counts, ["topic"], "left").select(
        "tag",
        "topic",
        (F.coalesce("others", F.lit(0)) + 1).alias("topic_size"),
        "posts",
    )


def rank_related_tags(
    posts: DataFrame, seed_tag: str, steps: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Score each tag's relevance to `seed_tag` with personalized PageRank over tag co-occurrence.

    Each step sends a fraction `restart_prob` of a tag's score to `seed_tag` and distributes the
    rest to its neighbors, weighted by co-occurrence count. Scores propagate from tags to posts and
    back, so a step is linear in the number of (post, tag) pairs however many tags a post has.
    """
    seed_tag = seed_tag.lower()
    transitions = materialize(
        _build_transitions(_distinct_post_tags(posts)), "tag-routes"
    )
    seed_df = posts.sparkSession.range(1).select(F.lit(seed_tag).alias("tag"))
    scores = seed_df.withColumn("score", F.lit(1.0))
    if transitions.filter(F.col("tag") == seed_tag).isEmpty():
        return scores

    for step in range(steps):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "tag-scores")
        pool_scores = (
            skew_join(transitions, scores, ["tag"])
            .groupBy("pool")
            .agg(F.sum(F.col("score") / F.col("degree")).alias("pooled"))
        )
        scores = (
            skew_join(transitions, pool_scores, ["pool"])
            .select(
                "tag",
                ((1 - restart_prob) * F.col("pooled") * F.col("weight")).alias("score"),
            )
            .union(seed_df.withColumn("score", F.lit(restart_prob)))
            .groupBy("tag")
            .agg(F.sum("score").alias("score"))
        )
    return scores.filter(F.col("score") > 0)


def _build_transitions(post_tags: DataFrame) -> DataFrame:
    """Build the edges of the bipartite graph between tags and pools (distinct tag sets).

    A tag contributes its score divided by `degree` to each of its pools, and receives the pool's
    total times `weight`. That total includes the tag's own contribution, so each tag also gets a
    single-tag pool whose negative weight cancels the self-loop.
    """
    memberships = materialize(
        deduplicate_groups(post_tags).withColumnRenamed("item", "tag"), "tag-sets"
    )
    tag_stats = memberships.groupBy("tag").agg(
        F.sum(F.col("weight") * (F.col("size") - 1)).alias("degree"),
        (-F.sum("weight")).alias("weight"),
    )
    shared_edges = skew_join(memberships, tag_stats.drop("weight"), ["tag"])
    correction_edges = tag_stats.withColumn("owner", F.col("tag"))
    return shared_edges.unionByName(correction_edges, allowMissingColumns=True).select(
        "tag", F.struct("group", "owner").alias("pool"), "degree", "weight"
    )


def rank_trending_tags(hourly_counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each hour's top tags by hour-over-hour increase, given `posts` per `hour` and `tag`."""
    previous_hour_window = (
        Window.partitionBy("tag").orderBy("hour").rangeBetween(-clock.HOUR, -1)
    )
    previous_count = F.coalesce(F.sum("posts").over(previous_hour_window), F.lit(0))
    increase = F.col("posts") - F.col("previous")
    trending = hourly_counts.withColumn("previous", previous_count).filter(increase > 0)
    return top_per_group(trending, ["hour"], [increase.desc(), "tag"], limit)
