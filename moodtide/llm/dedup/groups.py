"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Deduplicate identical shingle sets, keeping one representative document per set.
2. Generate a bounded number of candidates for each representative with the LSH forest.
3. Verify candidates on the full sets and compute connected components over the verified edges.
4. Run an exact prefix filter to recover edges between components missed in dense regions.

Intermediate results are materialized to shared storage, so losing an executor only reruns its
own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.dedup import crowds
from moodtide.llm.dedup.forest import forest_neighbours
from moodtide.llm.dedup.sketches import Shingler
from moodtide.operators.components import connected_components
from moodtide.operators.relational import broadcast_if_small, first_per_key, skew_join
from moodtide.session import materialize

_ID_ROW_BYTES = 32


def near_duplicate_groups(
    documents: DataFrame,
    threshold_pct: int = 75,
    shingle_width: int = 5,
    n_trees: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per `doc_id`, with the smallest id in its group as `component_id`.

    Two documents match if the Jaccard similarity of their `shingle_width`-word shingle sets is at
    least `threshold_pct` percent. Lower thresholds need more trees; see `forest`. Also returns
    `n_shingles`, `kept` (whether the document has its group's smallest id) and `n_rows` (the
    number of input rows with that id).

    Null, empty or blank texts have no shingles and never match. Texts are never truncated. Rows
    that share an id count as one document, using the text with the smallest hash. Rows with a
    null id never match and collapse into a single kept row with a null component.
    """
    shingler = Shingler(shingle_width, n_trees)
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, shingler), "sketches")
    is_eligible = F.isnotnull("id") & (F.col("size") > 0)
    by_digest = sketches.filter(is_eligible).groupBy("digest")
    distinct_sketches = by_digest.agg(
        F.min(F.struct("id", "size", "signature")).alias("first")
    )
    roots = _find_components(
        texts, distinct_sketches.select("first.*"), shingler, threshold_pct
    )

    representatives = by_digest.agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )
    duplicate_groups = (
        representatives.join(roots, "node", "left")
        .filter((F.col("copies") > 1) | F.isnotnull("root"))
        .select("digest", F.coalesce("root", "node").alias("root"))
    )
    component_id = F.coalesce(F.when(is_eligible, F.col("root")), "id")
    return skew_join(sketches, duplicate_groups, ["digest"], "left").select(
        F.col("id").alias("doc_id"),
        F.col("size").cast("long").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame,
    groups: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate `documents`, keeping one full row per group from `near_duplicate_groups`.

    All rows with a null id are retained. Texts are shuffled only if the set of ids to drop is too
    large to broadcast.
    """
    has_duplicate_id = F.col("kept") & (F.col("n_rows") > 1)

    def select_ids(df: DataFrame) -> DataFrame:
        return broadcast_if_small(
            df.select(F.col("doc_id").alias(id_column)), _ID_ROW_BYTES
        )

    duplicates = materialize(
        groups.filter(~F.col("kept") | has_duplicate_id), "duplicates"
    )
    retained = documents.join(select_ids(duplicates), id_column, "left_anti").select(
        *documents.columns
    )
    same_id_rows = documents.join(
        select_ids(duplicates.filter(has_duplicate_id)), id_column, "left_semi"
    )
    canonical_row = F.min_by(F.struct(*documents.columns), F.xxhash64(text_column))
    return retained.union(
        same_id_rows.groupBy(id_column).agg(canonical_row.alias("row")).select("row.*")
    )


def _compute_sketches(texts: DataFrame, shingler: Shingler) -> DataFrame:
    sketch = F.struct(
        F.xxhash64("text").alias("hash"), shingler.sketch("text").alias("sketch")
    )
    return (
        texts.select("id", sketch.alias("text"))
        .groupBy("id")
        .agg(F.min("text").alias("text"), F.count("*").alias("n_rows"))
        .select("id", "n_rows", "text.sketch.*")
    )


def _find_components(
    texts: DataFrame, sketches: DataFrame, shingler: Shingler, threshold_pct: int
) -> DataFrame:
    """Return the component `root` of each `node`, given documents with distinct shingle sets."""
    neighbours = materialize(forest_neighbours(sketches, threshold_pct), "neighbours")
    # Compute full shingle sets only for documents that have a candidate match.
    candidate_ids = broadcast_if_small(
        neighbours.select("id", "is_crowded"), _ID_ROW_BYTES
    )
    candidate_texts = first_per_key(
        texts.join(candidate_ids, "id"), ["id"], [F.xxhash64("text")]
    )
    shingles = shingler.shingles("text").alias("shingles")
    shingle_sets = materialize(
        candidate_texts.select("id", "is_crowded", shingles), "shingles"
    )

    roots = connected_components(
        _verify_pairs(_candidate_pairs(neighbours), shingle_sets, threshold_pct)
    )
    prefixes = materialize(
        crowds.build_prefixes(shingle_sets.filter("is_crowded"), threshold_pct),
        "prefixes",
    )
    for find_pairs in (crowds.likeliest_pairs, crowds.all_pairs):
        pairs = materialize(find_pairs(prefixes, roots), "pairs")
        if pairs.isEmpty():
            continue
        edges = materialize(_verify_pairs(pairs, shingle_sets, threshold_pct), "links")
        if not edges.isEmpty():
            roots = connected_components(roots.toDF("a", "b").union(edges))
    return roots


def _candidate_pairs(neighbours: DataFrame) -> DataFrame:
    """Return distinct candidate pairs. `a` generated the pair, so only `b` can be a hot key."""
    candidates = neighbours.select("id", F.explode("partners").alias("partner"))
    pair_key = F.least("id", "partner").alias("low"), F.greatest("id", "partner").alias(
        "high"
    )
    pairs = candidates.groupBy(*pair_key).agg(F.max("id").alias("a"))
    other_id = F.when(F.col("a") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    return pairs.select("a", other_id.alias("b"))


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            shingle_sets.select("id", "shingles").toDF(side, f"{side}_set"),
            [side],
        )
    overlap = F.size(F.array_intersect("a_set", "b_set")).cast("long")
    size_sum = F.size("a_set").cast("long") + F.size("b_set")
    return pairs.filter(
        (100 + threshold_pct) * overlap >= threshold_pct * size_sum
    ).select("a", "b")
