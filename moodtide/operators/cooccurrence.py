"""Count how often two items, such as tags or keywords, co-occur in a post.

The input is a table of distinct *memberships*, one row per `group` (the post) and `item`. Groups
are never collected into arrays, so they can be arbitrarily large.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.operators.relational import skew_join
from moodtide.session import materialize

LARGE_GROUP_SIZE = 64


def deduplicate_groups(memberships: DataFrame) -> DataFrame:
    """Keep the memberships of one representative group per distinct set of two or more items.

    Adds the set's `size` and its `weight`, the number of groups with that set, so duplicate posts
    add no downstream cost. Sets are identified by their size and a 128-bit fingerprint.
    """
    hash_low, hash_high = (
        F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in range(2)
    )
    representatives = (
        memberships.groupBy("group")
        .agg(F.count("*").alias("size"), hash_low.alias("low"), hash_high.alias("high"))
        .filter(F.col("size") > 1)
        .groupBy("size", "low", "high")
        .agg(F.min("group").alias("group"), F.count("*").alias("weight"))
        .select("group", "size", "weight")
    )
    return skew_join(memberships, representatives, ["group"])


def count_pairs(members: DataFrame, pair_filter: Column | None = None) -> DataFrame:
    """Return item pairs `a < b` with `posts_a`, `posts_b` and their `shared` post count.

    `members` is the output of `deduplicate_groups` with each item's `posts` count added. The
    self-join is salted for large groups to spread their pairs across many tasks.
    """
    num_salts = F.ceil(F.col("size") / LARGE_GROUP_SIZE)
    left = _select_pair_side(
        members,
        "a",
        "weight",
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("slice"),
    )
    right = _select_pair_side(
        members, "b", F.pmod(F.xxhash64("item"), num_salts).alias("slice")
    )
    # Pin the partition count, because the join output can be far larger than its input suggests.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = left.repartition(num_partitions, "group", "slice").join(
        right, ["group", "slice"]
    )
    pairs = pairs.filter(F.col("a") < F.col("b"))
    if pair_filter is not None:
        pairs = pairs.filter(pair_filter)
    return _total(pairs, "weight")


def find_similar_pairs(
    members: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return the rows of `count_pairs` that meet both thresholds, without enumerating all pairs.

    Pairs whose post counts differ too much are pruned. An item is also excluded from pairing within
    large groups if those groups alone cannot meet the thresholds. Each of its qualifying pairs must
    then also occur in a small group, so the large groups are looked up only for those candidates.
    """

    def meets_thresholds(shared: Column, union_size: Column) -> Column:
        is_similar = (
            shared * min_jaccard.denominator >= union_size * min_jaccard.numerator
        )
        return is_similar & (shared >= min_shared)

    size_filter = meets_thresholds(
        F.least("posts_a", "posts_b"), F.greatest("posts_a", "posts_b")
    )
    members = materialize(members, "group-members")
    is_large_group = F.col("size") > LARGE_GROUP_SIZE
    large_groups = members.filter(is_large_group)
    if large_groups.isEmpty():
        pairs = count_pairs(members, size_filter)
    else:
        should_pair = meets_thresholds(F.sum("weight"), F.max("posts")).alias("paired")
        large_groups = skew_join(
            large_groups, large_groups.groupBy("item").agg(should_pair), ["item"]
        )
        members_to_pair = members.filter(~is_large_group).unionByName(
            large_groups.filter("paired").drop("paired")
        )
        pairs = _add_large_group_counts(
            materialize(count_pairs(members_to_pair, size_filter), "pairs"),
            large_groups,
        )
    shared = F.col("shared")
    return pairs.filter(
        meets_thresholds(shared, F.col("posts_a") + F.col("posts_b") - shared)
    )


def _add_large_group_counts(pairs: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Add each pair's large-group co-occurrences that were skipped during candidate generation."""
    members_a, members_b = (
        _select_pair_side(
            large_groups, side, "weight", F.col("paired").alias(f"by_{side}")
        )
        for side in ("a", "b")
    )
    matched_a = skew_join(pairs, members_a, ["a", "posts_a"])
    matched_both = skew_join(matched_a, members_b, ["group", "weight", "b", "posts_b"])
    uncounted = matched_both.filter(~(F.col("by_a") & F.col("by_b"))).withColumn(
        "shared", F.col("weight")
    )
    return _total(pairs.unionByName(uncounted.select(*pairs.columns)), "shared")


def _select_pair_side(
    members: DataFrame, side: str, *extra_columns: Column | str
) -> DataFrame:
    item = F.col("item").alias(side)
    posts = F.col("posts").alias(f"posts_{side}")
    return members.select("group", item, posts, *extra_columns)


def _total(pairs: DataFrame, count_column: str) -> DataFrame:
    return pairs.groupBy("a", "b", "posts_a", "posts_b").agg(
        F.sum(count_column).alias("shared")
    )
