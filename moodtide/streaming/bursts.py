"""Sessionize each keyword's messages into bursts of continuous activity.

A session window would send all of a hot keyword's messages through one task, and could emit a
burst only after the watermark has closed it. Instead, each batch is pre-aggregated to one span per
keyword and time window, and those spans are merged with stored runs within the inactivity gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodtide import schemas
from moodtide.functions import clock
from moodtide.functions.clock import MICROS_PER_SECOND
from moodtide.operators.buckets import aggregate_by_window
from moodtide.operators.messages import decode_with_valid_sentiment
from moodtide.operators.relational import collect_min_max, skew_join
from moodtide.operators.spans import merge_spans
from moodtide.session import cached
from moodtide.sources.store import Store
from moodtide.sources.tables import KeyedTable, TableSpec
from moodtide.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    compact_when_due,
    start_foreach_batch,
)

# Runs of any length, with bounds in epoch microseconds. Both tables are partitioned by end day.
RUNS = TableSpec(
    "keyword_runs",
    schemas.record(
        keyword=schemas.STRING,
        day=schemas.STRING,
        start=schemas.LONG,
        end=schemas.LONG,
        messages=schemas.LONG,
        total=schemas.DOUBLE,
    ),
    ("keyword", "day", "start"),
)
BURSTS = TableSpec(
    "keyword_bursts",
    schemas.record(
        keyword=schemas.STRING,
        day=schemas.STRING,
        first_ts=schemas.TIMESTAMP,
        last_ts=schemas.TIMESTAMP,
        messages=schemas.LONG,
        sentiment=schemas.DOUBLE,
    ),
    ("keyword", "day", "first_ts"),
)


def start_bursts(
    messages: DataFrame,
    store: Store,
    gap: int = 2 * clock.MINUTE,
    min_messages: int = 5,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `BURSTS`: runs of at least `min_messages` messages at most `gap` seconds apart."""
    runs = store.table(RUNS)
    bursts = store.table(BURSTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        compact_when_due(schedule, batch_id, runs.before(batch_id), bursts)
        with cached(_build_spans(batch_df, gap)) as spans:
            if (
                stored_runs := _read_mergeable_runs(runs.before(batch_id), spans, gap)
            ) is None:
                return
            with cached(_merge_runs(stored_runs, spans, gap)) as merged_runs:
                old_bursts, new_bursts = (
                    _select_bursts(df, min_messages)
                    for df in (stored_runs, merged_runs)
                )
                bursts.supersede(old_bursts, new_bursts, batch_id)
                runs.supersede(stored_runs, merged_runs, batch_id)

    decoded = decode_with_valid_sentiment(messages).select("keyword", "ts", "sentiment")
    return start_foreach_batch(
        decoded, process_batch, store.checkpoint(BURSTS.name), schedule
    )


def _build_spans(messages: DataFrame, gap: int) -> DataFrame:
    """Aggregate messages into one span per keyword and window.

    The window is no longer than the gap, so its messages always belong to the same run.
    """
    return aggregate_by_window(
        messages,
        F.unix_micros(F.min("ts")).alias("start"),
        F.unix_micros(F.max("ts")).alias("end"),
        F.count("*").alias("messages"),
        F.sum("sentiment").alias("total"),
        length=gap,
    ).drop("timestamp", "day")


def _read_mergeable_runs(
    runs: KeyedTable, spans: DataFrame, gap: int
) -> DataFrame | None:
    """Return stored runs that end late enough to merge with a new span, or None if no spans."""
    cutoff = F.col("start") - gap * MICROS_PER_SECOND
    if not (cutoff_range := collect_min_max(spans, cutoff)):
        return None
    recent_runs = runs.read().filter(
        F.col("day") >= clock.day_key_from_seconds(cutoff_range[0] // MICROS_PER_SECOND)
    )
    keyword_cutoffs = spans.groupBy("keyword").agg(F.min(cutoff).alias("earliest"))
    return skew_join(recent_runs, keyword_cutoffs, ["keyword"]).filter(
        F.col("end") >= F.col("earliest")
    )


def _merge_runs(runs: DataFrame, spans: DataFrame, gap: int) -> DataFrame:
    merged = merge_spans(
        runs.select(*spans.columns).union(spans),
        gap=gap * MICROS_PER_SECOND,
        block=clock.DAY * MICROS_PER_SECOND,
        measures={"messages": F.sum, "total": F.sum},
    )
    return merged.withColumn(
        "day", clock.day_key(F.unix_seconds(F.timestamp_micros("end")))
    )


def _select_bursts(runs: DataFrame, min_messages: int) -> DataFrame:
    return runs.filter(F.col("messages") >= min_messages).select(
        "keyword",
        "day",
        F.timestamp_micros("start").alias("first_ts"),
        F.timestamp_micros("end").alias("last_ts"),
        "messages",
        (F.col("total") / F.col("messages")).alias("sentiment"),
    )
