"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree sorts documents by a different eight-symbol slice of the signature. The first four symbols
identify a *region* (an LSH bucket), and only documents in the same region are compared. Search
depth depends on density: in a sparse region all members are candidates, while in a *dense* region
only the neighbours in sort order with the longest common prefix are.

Two sets with similarity `s` share no region with probability `(1 - s**4) ** trees`. With 32 trees,
this false negative rate is 5e-6 at similarity 0.75 and 5e-8 at 0.8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.llm.dedup.sketches import SYMBOL_BITS, SYMBOLS_PER_LONG
from moodtide.operators.relational import skew_join

# Regions with at most this many documents are considered sparse.
MAX_SPARSE_REGION_SIZE = 8
# Large regions are salted into cells of about this many rows to avoid skew when sorting.
_CELL_ROWS = 256
_MAX_DENSE_NEIGHBOURS = 3


def forest_neighbours(sketches: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the candidate neighbours (`partners`) and dense-region flag (`is_crowded`) per `id`.

    `sketches` must have `id`, `size` and `signature` columns. A document with no dense region
    lists every document it shares a region with, unless their sizes alone rule out a similarity
    of `threshold_pct`. Other documents list only their nearest few neighbours, so a pair is missed
    only if both documents are in dense regions. Isolated documents are omitted from the output.
    """
    cell_window = Window.partitionBy("region", "cell").orderBy("tail", "id")
    neighbours = F.collect_list(F.struct("id", "size", "tail")).over(
        cell_window.rowsBetween(1 - MAX_SPARSE_REGION_SIZE, MAX_SPARSE_REGION_SIZE - 1)
    )
    ranked_ids = F.array_distinct(F.sort_array("ranked")["id"])
    return (
        _shared_region_members(sketches)
        .withColumn("nearby", neighbours)
        .withColumn(
            "ranked",
            _limit_dense_neighbours(_rank_neighbours(F.col("nearby"), threshold_pct)),
        )
        .groupBy("id")
        .agg(
            F.max("is_crowded").alias("is_crowded"),
            F.flatten(F.collect_list("ranked")).alias("ranked"),
        )
        .filter(F.col("is_crowded") | (F.size("ranked") > 0))
        .select(
            "id", "is_crowded", _limit_dense_neighbours(ranked_ids).alias("partners")
        )
    )


def _shared_region_members(sketches: DataFrame) -> DataFrame:
    signature = F.col("signature")
    entries = sketches.select("id", "size", signature, F.posexplode(signature)).select(
        "id",
        "size",
        F.xxhash64("pos", "col").alias("region"),
        F.get(signature, (F.col("pos") + 1) % F.size(signature)).alias("tail"),
    )
    shared_regions = entries.groupBy("region").count().filter(F.col("count") > 1)
    return skew_join(entries, shared_regions, ["region"]).select(
        *entries.columns,
        (F.col("count") > MAX_SPARSE_REGION_SIZE).alias("is_crowded"),
        F.pmod(F.xxhash64("id", "region"), F.ceil(F.col("count") / _CELL_ROWS)).alias(
            "cell"
        ),
    )


def _rank_neighbours(neighbours: Column, threshold_pct: int) -> Column:
    """Rank the other documents that pass the size filter by descending common prefix length."""
    size = F.col("size")

    def is_candidate(other: Column) -> Column:
        smaller, larger = (
            fn(size, other["size"]).cast("long") for fn in (F.least, F.greatest)
        )
        return (other["id"] != F.col("id")) & (100 * smaller >= threshold_pct * larger)

    def with_distance(other: Column) -> Column:
        tail_xor = other["tail"].bitwiseXOR(F.col("tail"))
        symbols_after_prefix = sum(
            (F.shiftrightunsigned(tail_xor, symbol_index * SYMBOL_BITS) != 0).cast(
                "int"
            )
            for symbol_index in range(SYMBOLS_PER_LONG)
        )
        return F.struct(symbols_after_prefix.alias("distance"), other["id"].alias("id"))

    return F.sort_array(F.transform(F.filter(neighbours, is_candidate), with_distance))


def _limit_dense_neighbours(ranked_neighbours: Column) -> Column:
    nearest = F.slice(ranked_neighbours, 1, _MAX_DENSE_NEIGHBOURS)
    return F.when(F.col("is_crowded"), nearest).otherwise(ranked_neighbours)
