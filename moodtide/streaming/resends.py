"""Deduplicated history: each post counts once per keyword, no matter how often it was resent."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodtide import schemas
from moodtide.functions import clock
from moodtide.functions.scores import SCORES
from moodtide.operators.buckets import score_aggregates
from moodtide.operators.messages import arrival, for_history, post_id
from moodtide.operators.relational import (
    collect_distinct_times,
    first_per_key,
    skew_join,
)
from moodtide.session import cached
from moodtide.sources.store import STATE_PREFIX, Store
from moodtide.sources.tables import KeyedTable, TableSpec
from moodtide.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    compact_when_due,
    start_foreach_batch,
)
from moodtide.streaming.totals import MINUTE_KEY

COUNTED_MESSAGES = TableSpec(
    f"{STATE_PREFIX}counted_messages",
    schemas.record(
        keyword=schemas.STRING,
        day=schemas.STRING,
        timestamp=schemas.LONG,
        key=schemas.STRING,
        sentiment=schemas.DOUBLE,
        weighted=schemas.DOUBLE,
        arrival=schemas.ARRIVAL,
    ),
    ("timestamp", "keyword", "key", "day"),
)

_DEDUP_KEY = ["keyword", "key"]


def start_history_without_resends(
    messages: DataFrame, store: Store, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Build the store's history from the earliest-arriving message for each keyword and key.

    Counted messages are persisted in a state table. A duplicate that is read later but arrived
    earlier replaces the stored message, regardless of the time between them.
    """
    state_table = store.table(COUNTED_MESSAGES)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        compact_when_due(
            schedule, batch_id, store.history, state_table.before(batch_id)
        )
        with cached(first_per_key(batch_df, _DEDUP_KEY, ["arrival"])) as deduped_df:
            _recompute_affected_minutes(
                store.history, state_table, deduped_df, batch_id
            )

    timestamp = clock.bucket_end("ts")
    keyed_df = for_history(messages.filter(F.isnotnull("key"))).withColumns(
        {"timestamp": timestamp, "day": clock.day_key(timestamp), "arrival": arrival()}
    )
    stream_df = keyed_df.select(*COUNTED_MESSAGES.schema.names)
    return start_foreach_batch(
        stream_df, write_batch, store.checkpoint(COUNTED_MESSAGES.name), schedule
    )


def _recompute_affected_minutes(
    history: KeyedTable, state_table: KeyedTable, deduped_df: DataFrame, batch_id: int
) -> None:
    """Recompute the current and previous minute buckets of the posts in `deduped_df`."""
    previous_state = state_table.before(batch_id).listed()
    with _compute_changes(previous_state, deduped_df) as changes_df:
        if not (timestamps := collect_distinct_times(changes_df, "timestamp")):
            return
        inserts_df = changes_df.filter("wins")
        superseded_df = changes_df.filter("NOT wins")
        affected_keys_df = changes_df.select(*MINUTE_KEY).distinct()
        recomputed_df = (
            skew_join(
                previous_state.read_at("timestamp", timestamps),
                affected_keys_df,
                MINUTE_KEY,
                "left_semi",
            )
            .join(superseded_df, _DEDUP_KEY, "left_anti")
            .unionByName(inserts_df.select(*COUNTED_MESSAGES.schema.names))
            .groupBy(*MINUTE_KEY)
            .agg(*score_aggregates())
        )
        # Only a minute bucket with a superseded message can become empty.
        history.supersede(superseded_df.select(*MINUTE_KEY).distinct(), recomputed_df)
        state_table.supersede(superseded_df, inserts_df, batch_id)


def _compute_changes(
    previous_state: KeyedTable, deduped_df: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Return new messages to insert (`wins` is true) and stored ones they supersede (false)."""
    if not previous_state.has_files():
        # With no stored state, every row is an insert, and `deduped_df` is already cached.
        return nullcontext(deduped_df.withColumn("wins", F.lit(True)))
    existing_df = (
        previous_state.read()
        .filter(_key_range_filter(deduped_df))
        .join(deduped_df, _DEDUP_KEY, "left_semi")
    )
    candidates_df = deduped_df.withColumn("is_new", F.lit(True)).unionByName(
        existing_df.withColumn("is_new", F.lit(False))
    )
    is_earliest = (
        F.row_number().over(
            Window.partitionBy(*_DEDUP_KEY).orderBy("arrival", "is_new")
        )
        == 1
    )
    return cached(candidates_df.withColumn("wins", is_earliest).filter("wins = is_new"))


def _key_range_filter(messages: DataFrame) -> Column:
    """Build a pushdown range predicate on `key` that covers all keys in `messages`.

    Post ids increase over time, so file statistics let the scan skip most old files. Keys that
    are not post ids get a separate range, which keeps the id range narrow.
    """
    key_bounds = (
        messages.groupBy(post_id().isNull()).agg(F.min("key"), F.max("key")).collect()
    )
    predicates = (
        F.col("key").between(min_key, max_key) for _, min_key, max_key in key_bounds
    )
    return reduce(or_, predicates, F.lit(False))
