"""Exact candidate generation for dense regions, where the LSH forest returns only a few neighbours.

Uses positional prefix filtering (Xiao et al., WWW 2008). With each set's shingles ordered by
ascending frequency, two similar sets must share a shingle in their prefixes. Common boilerplate
sorts last, so it generates no candidates. Documents in the same connected component are treated
as a unit, so a large cluster of near duplicates generates no internal pairs.

A document needs only one edge to join a component. It is therefore compared with one
representative per shingle first, and with all possible matches only if it is still unconnected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.operators.relational import skew_join


def build_prefixes(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Build each `id`'s prefix: the shingles that could be its first overlap with a similar set.

    A shingle's `reach` is the largest size of a set that can still meet the `threshold_pct`
    similarity threshold using only that shingle and the ones after it.
    """
    sized_sets = shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    occurrences = sized_sets.select(
        "id", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = occurrences.groupBy("shingle").count().filter(F.col("count") > 1)
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("count", "shingle")), asc=False
    )

    def build_entry(shingle: Column, index: Column) -> Column:
        max_overlap = index.cast("long") + 1
        max_size = F.floor(max_overlap * (100 + threshold_pct) / threshold_pct) - F.col(
            "size"
        )
        in_prefix = 100 * max_overlap >= threshold_pct * F.col("size")
        return F.when(
            in_prefix, F.struct(shingle.alias("shingle"), max_size.alias("reach"))
        )

    return (
        skew_join(occurrences, frequencies, ["shingle"])
        .groupBy("id", "size")
        .agg(by_frequency_desc["shingle"].alias("shared"))
        .filter(100 * F.size("shared").cast("long") >= threshold_pct * F.col("size"))
        .select(
            "id",
            "size",
            F.array_compact(F.transform("shared", build_entry)).alias("prefix"),
        )
    )


def likeliest_pairs(prefixes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the subset of `all_pairs` where `b` has the highest `reach` for some shingle."""
    entries = _explode_prefixes(prefixes, roots)
    smaller_side = _filter_smaller_side(entries)
    entry_struct = F.struct(*smaller_side.drop("shingle").columns)
    top_entries = smaller_side.groupBy("shingle").agg(
        F.max_by(entry_struct, F.struct("b_reach", F.bitwise_not("b"))).alias("hub")
    )
    return _distinct_pairs(
        skew_join(entries, top_entries.select("shingle", "hub.*"), ["shingle"])
    )


def all_pairs(prefixes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return all pairs `a`, `b` of sets in different components that pass the prefix filter."""
    entries = _explode_prefixes(prefixes, roots)
    smaller_side = _filter_smaller_side(entries)
    component_bounds = smaller_side.groupBy("shingle", "b_root").agg(
        F.min("b_size").alias("b_size"), F.max("b_reach").alias("b_reach")
    )
    candidates = skew_join(entries, component_bounds, ["shingle"]).filter(
        _is_candidate_pair()
    )
    pairs = skew_join(
        candidates.drop("b_size", "b_reach"), smaller_side, ["shingle", "b_root"]
    )
    is_ordered = (F.col("b_size") < F.col("size")) | (F.col("b") < F.col("id"))
    return _distinct_pairs(pairs.filter(is_ordered))


def _explode_prefixes(prefixes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = prefixes.join(roots.withColumnRenamed("node", "id"), "id", "left")
    return joined.select(
        "id", F.coalesce("root", "id").alias("root"), "size", F.inline("prefix")
    )


def _filter_smaller_side(entries: DataFrame) -> DataFrame:
    """Keep entries eligible to be the smaller set of a pair, which requires `reach >= size`."""
    eligible = entries.filter(F.col("reach") >= F.col("size"))
    return eligible.toDF("b", "b_root", "b_size", "shingle", "b_reach")


def _distinct_pairs(joined: DataFrame) -> DataFrame:
    return (
        joined.filter(_is_candidate_pair())
        .select(F.col("id").alias("a"), "b")
        .distinct()
    )


def _is_candidate_pair() -> Column:
    return (
        (F.col("root") != F.col("b_root"))
        & (F.col("b_size") <= F.least("size", "reach"))
        & (F.col("size") <= F.col("b_reach"))
    )
