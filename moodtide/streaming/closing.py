"""Per-minute history finalized after a grace period, with a side table for late messages.

A watermark would drop late messages silently, and which ones would depend on batch boundaries.
Instead, lateness is determined by each message's arrival time. The stream itself is stateless:
each history row stores its running sums, a batch adds to the sums of open windows, and a closed
window is never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodtide import schemas
from moodtide.functions import clock
from moodtide.operators.messages import for_history
from moodtide.operators.relational import collect_distinct_times
from moodtide.session import cached
from moodtide.sources.store import Store
from moodtide.sources.tables import KeyedTable, TableSpec
from moodtide.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    compact_when_due,
    start_foreach_batch,
)
from moodtide.streaming.totals import (
    MINUTE_KEY,
    SCORE_SUMS,
    add_stored_totals,
    aggregate_score_sums,
    with_means,
)

ON_TIME_HISTORY = TableSpec(
    "timely_history", StructType([*schemas.HISTORY, *SCORE_SUMS]), MINUTE_KEY
)
LATE_MESSAGES = TableSpec(
    "late_messages",
    StructType([*schemas.MESSAGE, *(schemas.HISTORY[name] for name in MINUTE_KEY)]),
    ("shard", "shard_offset", "day"),
)


def start_closing_history(
    messages: DataFrame,
    store: Store,
    grace_seconds: int = 2 * clock.MINUTE,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Aggregate only messages that arrive less than `grace_seconds` after their minute ends."""
    history_table = store.table(ON_TIME_HISTORY)
    late_table = store.table(LATE_MESSAGES)
    is_late = F.unix_seconds("arrived_at") >= F.col("timestamp") + grace_seconds

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        compact_when_due(schedule, batch_id, history_table.before(batch_id), late_table)
        with cached(batch_df):
            late_df = batch_df.filter(is_late).withColumn(
                "day", clock.day_key("timestamp")
            )
            late_table.upsert(late_df, batch_id)
            _add_to_open_minutes(history_table, batch_df.filter(~is_late), batch_id)

    decoded = for_history(messages).withColumn("timestamp", clock.bucket_end("ts"))
    return start_foreach_batch(
        decoded, process_batch, store.checkpoint(ON_TIME_HISTORY.name), schedule
    )


def _add_to_open_minutes(
    history: KeyedTable, messages: DataFrame, batch_id: int
) -> None:
    if minutes := collect_distinct_times(messages, "timestamp"):
        totals = add_stored_totals(
            aggregate_score_sums(messages), history.before(batch_id), minutes
        )
        history.upsert(with_means(totals), batch_id)


def read_with_late_counts(store: Store) -> DataFrame:
    """Return the on-time history with a `late` column counting each minute's late messages."""
    history = store.table(ON_TIME_HISTORY).read().select(*schemas.HISTORY.names)
    late_counts = (
        store.table(LATE_MESSAGES)
        .read()
        .groupBy(*MINUTE_KEY)
        .agg(F.count("*").alias("late"))
    )
    return history.join(late_counts, list(MINUTE_KEY), "full").fillna(
        0, ["count", "late"]
    )
