"""Merge each keyword's time spans into contiguous runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Measures = Mapping[str, Callable[[str], Column]]


def merge_spans(
    spans: DataFrame, gap: int, block: int, measures: Measures
) -> DataFrame:
    """Merge spans (`keyword`, `start`, `end`) that overlap or are at most `gap` apart.

    `measures` maps each remaining column to its aggregate function, such as `F.sum`. Spans are
    first merged in parallel within blocks of `block` time units. Only runs near a block boundary
    (at most two per block) are then merged across the keyword's blocks.
    """
    start, end = F.col("start"), F.col("end")
    start_block = F.floor(start / block)
    exploded = spans.withColumn(
        "_block", F.explode(F.sequence(start_block, F.floor(end / block)))
    )
    masked_measures = {
        name: F.when(F.col("_block") == start_block, F.col(name)) for name in measures
    }
    runs = _merge(exploded.withColumns(masked_measures), gap, measures)
    is_interior = F.floor((start - gap) / block) == F.floor((end + gap) / block)
    return _merge(
        runs.withColumn("_block", F.when(is_interior, start_block)), gap, measures
    ).drop("_block")


def _merge(spans: DataFrame, gap: int, measures: Measures) -> DataFrame:
    window = Window.partitionBy("keyword", "_block").orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_opens", F.col("start") > max_previous_end + gap)
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy("keyword", "_block", "_run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(agg_func(name).alias(name) for name, agg_func in measures.items()),
        )
        .drop("_run")
    )
