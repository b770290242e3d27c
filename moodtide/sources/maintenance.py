"""Batch maintenance jobs for a store: backfills, compaction, retention and deletions.

Each job is idempotent from a reader's perspective. Tables support only one writer at a time,
so stop any stream that writes to the table first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.functions import clock
from moodtide.functions.columns import ColumnOrName, as_column
from moodtide.functions.scores import SCORES
from moodtide.operators import buckets, reports
from moodtide.operators.messages import post_id, get_rejected_messages
from moodtide.operators.relational import (
    collect_min_max,
    collect_distinct_days,
    collect_distinct_times,
    skew_join,
)
from moodtide.session import materialize
from moodtide.sources import retention
from moodtide.sources.store import ARCHIVE, REJECTED, WITHDRAWN, Store
from moodtide.sources.tables import KeyedTable, TableSpec

HOUR_ROW = schemas.record(
    keyword=schemas.STRING,
    day=schemas.STRING,
    hour=schemas.LONG,
    count=schemas.LONG,
    sentiment=schemas.DOUBLE,
    weighted=schemas.DOUBLE,
)
HOURLY_REPORT = TableSpec("hourly_report", HOUR_ROW, ("keyword", "day", "hour"))


def backfill_history(
    store: Store, messages: DataFrame, interval: int = clock.MINUTE
) -> int:
    """Upsert the history rows aggregated from `messages` and return the write version."""
    return store.history.upsert(buckets.build_history_rows(messages, interval))


def backfill_archive(
    store: Store, messages: DataFrame, interval: int = clock.MINUTE
) -> int:
    """Upsert message texts into the archive, overwriting even rows that arrived later.

    Returns the write version.
    """
    timestamped = messages.filter(F.isnotnull("ts"))
    days = collect_distinct_times(
        timestamped, clock.day_key(clock.bucket_end("ts", interval))
    )
    existing = store.archive.read("_arrival").filter(
        F.col("day").isin(days) & F.isnotnull("_arrival")
    )
    arrivals = existing.select(*ARCHIVE.key, F.col("_arrival").alias("_stored"))
    updates = buckets.build_archive_rows(
        exclude_withdrawn_posts(store, messages), interval
    )
    updates = updates.join(arrivals, list(ARCHIVE.key), "left")
    # Ties on arrival order are resolved in favor of the later write.
    return store.archive.upsert(
        updates.withColumn("_arrival", F.greatest("_arrival", "_stored"))
    )


def quarantine(store: Store, messages: DataFrame) -> KeyedTable:
    """Quarantine messages rejected by the history or archive and return the quarantine table."""
    table = store.table(REJECTED)
    day = clock.day_key(F.unix_seconds("arrived_at"))
    table.upsert(
        get_rejected_messages(exclude_withdrawn_posts(store, messages)).withColumn(
            "day", day
        )
    )
    return table


def rebuild_snapshot(store: Store, as_of: int | None = None) -> int | None:
    """Overwrite the current table with one minute of the history, by default the latest.

    Returns that minute's end timestamp, or None if `as_of` is omitted and the history is empty.
    """
    if as_of is None:
        as_of = get_latest_minute(store.history)
    if as_of is None:
        store.current.replace(store.history.read().limit(0))
    else:
        store.current.replace(store.history.read_between("timestamp", as_of, as_of))
    return as_of


def get_latest_minute(history: KeyedTable) -> int | None:
    """Return the maximum `timestamp` without scanning older day partitions."""
    for day in reversed(history.days()):
        if bounds := collect_min_max(
            history.read().filter(F.col("day") == day), "timestamp"
        ):
            return bounds[1]
    return None


def scan_keyword_range(
    history: KeyedTable, keyword: str, start: int, end: int
) -> DataFrame:
    """Return a keyword's rows with `start <= timestamp < end`, ranked by `recency` (1 = latest)."""
    recency_window = Window.partitionBy("keyword").orderBy(F.desc("timestamp"))
    return (
        history.read_between("timestamp", start, end - 1)
        .filter(F.col("keyword") == keyword)
        .withColumn("recency", F.row_number().over(recency_window))
        .orderBy("recency")
    )


def compact_closed_days(table: KeyedTable, max_writes: int = 1) -> list[str]:
    """Drop superseded rows from day partitions exceeding `max_writes`, except the latest day."""
    listed_table = table.listed()
    days_to_compact = sorted(
        set(listed_table.unsettled_days(max_writes)) - set(listed_table.days()[-1:])
    )
    table.rewrite(days_to_compact)
    return days_to_compact


def erase_posts(store: Store, notices: DataFrame) -> None:
    """Record tombstones for withdrawn posts and delete them from the archive and quarantine."""
    day = clock.day_key(F.unix_seconds("ts")).alias("day")
    store.table(WITHDRAWN).upsert(
        notices.select(F.col("post_id").alias("id"), day).distinct()
    )
    delete_posts(store.archive, notices)
    delete_posts(store.table(REJECTED), notices, post_id())


def exclude_withdrawn_posts(store: Store, messages: DataFrame) -> DataFrame:
    """Filter out messages whose key matches a post ID tombstoned by `erase_posts`."""
    if not store.has_table(WITHDRAWN):
        return messages
    withdrawn_ids = (
        store.table(WITHDRAWN).read_all_versions().select(F.col("id").alias("_post"))
    )
    return _join_on_post_id(messages, post_id(), withdrawn_ids, "left_anti")


def delete_posts(
    table: KeyedTable, notices: DataFrame, id_col: ColumnOrName = "id"
) -> list[str]:
    """Delete withdrawn posts by rewriting the affected day partitions, and return those days."""
    withdrawn_ids = materialize(
        notices.select(F.col("post_id").alias("_post")).distinct(), "withdrawn"
    )
    days = collect_distinct_days(
        _join_on_post_id(table.read_all_versions(), id_col, withdrawn_ids, "left_semi")
    )
    table.rewrite(
        days, lambda df: _join_on_post_id(df, id_col, withdrawn_ids, "left_anti")
    )
    return days


def _join_on_post_id(
    df: DataFrame, id_col: ColumnOrName, post_ids: DataFrame, how: str
) -> DataFrame:
    return skew_join(
        df.withColumn("_post", as_column(id_col)), post_ids, ["_post"], how
    ).drop("_post")


def build_hourly_report(store: Store) -> KeyedTable:
    """Build and store the hourly report from the full history, and return its table."""
    report = store.table(HOURLY_REPORT)
    report.load(_build_hourly_rows(store.history.read()))
    return report


def refresh_hourly_report(store: Store, updates: DataFrame) -> int:
    """Upsert new history rows and recompute the affected hours of the report.

    Those hours are recomputed from the history rather than incremented, so replayed or
    corrected minutes are not double-counted. Returns the write version.
    """
    version = store.history.upsert(updates)
    hour = clock.floor_to("timestamp", clock.HOUR)
    if bounds := collect_min_max(updates, hour):
        history = store.history.read_between(
            "timestamp", bounds[0], bounds[1] + clock.HOUR - 1
        )
        affected_keys = updates.select("keyword", hour.alias("hour")).distinct()
        recomputed = _build_hourly_rows(history).join(
            affected_keys, ["keyword", "hour"], "left_semi"
        )
        store.table(HOURLY_REPORT).upsert(recomputed, version)
    return version


def downsample(store: Store, minute_days: int = 2) -> list[str]:
    """Downsample minute rows older than the latest `minute_days` calendar days to hourly rows."""
    return retention.downsample(store.history, store.hours, minute_days)


def read_both_grains(store: Store) -> DataFrame:
    """Read the full history after `downsample`, with each row's `grain`: `hour` or `minute`."""
    return retention.read_both_grains(store.history, store.hours)


def _build_hourly_rows(history: DataFrame) -> DataFrame:
    return reports.roll_up_hourly(history).withColumn("day", clock.day_key("hour"))
