"""Assign each piece to a sequence and an offset within that sequence.

Only the length histogram, which has at most `capacity` rows, is collected to the driver. The
packing plan is sent back as a slot table, and each piece is matched to a slot by its length and its
row number among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.llm.packing.layouts import Layout, plan_layouts
from moodtide.operators.relational import broadcast_if_small
from moodtide.session import materialize

_SLOT_COLUMNS = (
    "length",
    "first_number",
    "n_pieces",
    "first_sequence",
    "each",
    "first_offset",
)
# Pieces are numbered within hash buckets to avoid skew: a frequent length is spread over many tasks.
_MIN_BUCKETS = 256
_MAX_BUCKET_ROWS = 1_000_000


def pack_pieces(
    pieces: DataFrame, capacity: int, key: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`.

    Sequences are numbered from 0, hold at most `capacity` tokens and have no gaps. Pieces of equal
    length are placed by a hash of their `key`, so the result does not depend on partitioning.
    Duplicate rows and rows with null keys each get their own position, and empty input returns no
    rows. Other columns are preserved. A null or out-of-range length raises `ValueError`.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    slot_rows = [
        dict(zip(_SLOT_COLUMNS, slot))
        for slot in _generate_slots(plan_layouts(histogram, capacity))
    ]
    slots = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(slot_rows, schema))
    n_buckets = max(
        _MIN_BUCKETS, max(histogram.values(), default=0) // _MAX_BUCKET_ROWS
    )
    index_in_slot = F.col("number") - F.col("first_number")
    return (
        _number_by_length(pieces, key, n_buckets)
        .join(broadcast_if_small(slots, 8 * len(_SLOT_COLUMNS)), "length")
        .filter(index_in_slot.between(0, F.col("n_pieces") - 1))
        .select(
            "row.*",
            (F.col("first_sequence") + F.floor(index_in_slot / F.col("each"))).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + index_in_slot % F.col("each") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces per sequence and collect the piece `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _generate_slots(layouts: Counter[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield one slot row per run of equal lengths in a layout, covering all of its sequences."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for layout, n_sequences in sorted(layouts.items()):
        offset = 0
        for length, run in groupby(layout):
            run_size = len(list(run))
            yield length, assigned_counts[
                length
            ], run_size * n_sequences, first_sequence, run_size, offset
            assigned_counts[length] += run_size * n_sequences
            offset += run_size * length
        first_sequence += n_sequences


def _number_by_length(
    pieces: DataFrame, key: Sequence[str], n_buckets: int
) -> DataFrame:
    """Return each `row` with its `length` and a zero-based `number` among pieces of that length."""
    bucketed = pieces.select(
        F.struct("*").alias("row"),
        "length",
        F.pmod(F.xxhash64(*key), n_buckets).alias("lane"),
    )
    length_window = Window.partitionBy("length").orderBy("lane")
    buckets = bucketed.groupBy("length", "lane").count()
    buckets = buckets.withColumn(
        "before", F.sum("count").over(length_window) - F.col("count")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        *(F.col("row")[name] for name in key)
    )
    return bucketed.join(buckets, ["length", "lane"]).select(
        "row",
        "length",
        (F.col("before") + F.row_number().over(bucket_window) - 1).alias("number"),
    )
