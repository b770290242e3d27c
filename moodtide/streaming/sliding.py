"""Per-keyword volume and scores over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodtide import schemas
from moodtide.functions import clock
from moodtide.operators.messages import for_history
from moodtide.operators.relational import collect_distinct_times
from moodtide.session import cached
from moodtide.sources.store import Store
from moodtide.sources.tables import TableSpec
from moodtide.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    compact_when_due,
    start_foreach_batch,
)
from moodtide.streaming.totals import (
    SCORE_SUMS,
    add_stored_totals,
    aggregate_score_sums,
    with_means,
)

WINDOW = schemas.record(
    keyword=schemas.STRING,
    window_end=schemas.LONG,
    count=schemas.LONG,
    sentiment=schemas.SCORE,
    weighted=schemas.SCORE,
)
WINDOWS = TableSpec(
    "sliding_windows",
    StructType([*WINDOW, *SCORE_SUMS, schemas.HISTORY["day"]]),
    ("keyword", "day", "window_end"),
)


def start_sliding_windows(
    messages: DataFrame,
    store: Store,
    length: int = 15 * clock.MINUTE,
    slide: int = 5 * clock.MINUTE,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert sliding window aggregates into `WINDOWS`, including windows that are still open."""
    windows_table = store.table(WINDOWS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        compact_when_due(schedule, batch_id, windows_table.before(batch_id))
        increments_df = aggregate_score_sums(batch_df, length, slide).withColumnRenamed(
            "timestamp", "window_end"
        )
        with cached(increments_df):
            if window_ends := collect_distinct_times(increments_df, "window_end"):
                totals_df = add_stored_totals(
                    increments_df,
                    windows_table.before(batch_id),
                    window_ends,
                    "window_end",
                )
                windows_table.upsert(with_means(totals_df), batch_id)

    decoded_df = for_history(schedule.in_time(messages))
    return start_foreach_batch(
        decoded_df, write_batch, store.checkpoint(WINDOWS.name), schedule
    )
