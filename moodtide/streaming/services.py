"""The two services: one scores posts and publishes messages, the other stores those messages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodtide import schemas
from moodtide.functions import clock
from moodtide.models.base import SentenceModel
from moodtide.operators.buckets import build_archive_rows
from moodtide.operators.messages import encode, for_history, decode_for_storage
from moodtide.operators.posts import filter_eligible_posts
from moodtide.operators.relational import collect_distinct_times
from moodtide.operators.scoring import (
    POST_COLUMNS,
    score_posts,
    filter_succeeded,
    filter_unscored,
)
from moodtide.operators.tracks import TrackIndex
from moodtide.session import cached, in_parallel
from moodtide.sources.files import Location, write_once
from moodtide.sources.maintenance import (
    erase_posts,
    quarantine,
    exclude_withdrawn_posts,
)
from moodtide.sources.store import REJECTED, STATE_PREFIX, WITHDRAWN, Store
from moodtide.sources.tables import TableSpec
from moodtide.sources.topics import FolderTopic, Topic
from moodtide.streaming.runner import (
    AVAILABLE_NOW,
    BatchWriter,
    Schedule,
    compact_when_due,
    side,
    union_streams,
    start_foreach_batch,
    wait_for,
)
from moodtide.streaming.totals import (
    MINUTE_KEY,
    SCORE_SUMS,
    add_stored_totals,
    aggregate_score_sums,
    with_means,
)

TIME_MODES = ("event", "arrival", "processing")

# Exact sums underlying the history's rounded means, stored so that late messages can be added.
MINUTE_SUMS = TableSpec(
    f"{STATE_PREFIX}minute_sums",
    StructType(
        [*(schemas.HISTORY[name] for name in (*MINUTE_KEY, "count")), *SCORE_SUMS]
    ),
    MINUTE_KEY,
)


def start_scoring(
    feed: DataFrame,
    tracks: DataFrame,
    model: SentenceModel,
    topic: Topic,
    checkpoint: str,
    schedule: Schedule = AVAILABLE_NOW,
    strip_mentions: bool = False,
    failures: str | None = None,
) -> StreamingQuery:
    """Publish one JSON message for each eligible post in the feed and each track that it matches.

    Posts that fail scoring are skipped. If `failures` is set, they are written to that dead-letter
    directory with the error. Tracks are indexed once, so changes to them require a restart.
    """
    track_index = TrackIndex.of(tracks).saved()

    def publish_batch(posts_df: DataFrame, batch_id: int) -> None:
        query_id = posts_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_key = f"{query_id}-{batch_id}"
        scored_df = score_posts(posts_df, track_index, model, strip_mentions)
        if failures is None:
            topic.publish(encode(filter_succeeded(scored_df)), batch_key)
            return
        with cached(scored_df):
            write_once(
                filter_unscored(scored_df),
                Location(posts_df.sparkSession, failures),
                f"batch={batch_key}",
            )
            topic.publish(encode(filter_succeeded(scored_df)), batch_key)

    # Filter here: Spark cannot push predicates from foreachBatch to the scan or below the repartition.
    return start_foreach_batch(
        filter_eligible_posts(feed).select(*POST_COLUMNS),
        publish_batch,
        checkpoint,
        schedule,
    )


def start_storing(
    source: DataFrame,
    store: Store,
    interval: int = clock.MINUTE,
    schedule: Schedule = AVAILABLE_NOW,
    time_mode: str = "event",
    notices: DataFrame | None = None,
) -> StreamingQuery:
    """Keep the history, the snapshot and the archive up to date from a stream of messages.

    Each message is read and parsed once, and invalid ones are quarantined with a reason. With a
    stream of deletion `notices`, withdrawn texts are erased as notices arrive; their scores still
    count.
    """
    store.create()
    writers = [
        make_writer(store, interval, schedule)
        for make_writer in (_make_history_writer, _make_archive_writer)
    ]
    messages = with_bucket_time(source, time_mode, interval)
    return _start_writers(messages, notices, writers, store, "storing", schedule)


def run_both_services(
    feed: DataFrame,
    tracks: DataFrame,
    model: SentenceModel,
    topic: Topic,
    store: Store,
    interval: int = clock.MINUTE,
    schedule: Schedule = AVAILABLE_NOW,
    *,
    strip_mentions: bool = False,
    failures: str | None = None,
    time_mode: str = "event",
    notices: DataFrame | None = None,
) -> None:
    """Run the pipeline from raw feed to stored tables until stopped or, by default, caught up."""
    scoring_query = start_scoring(
        feed,
        tracks,
        model,
        topic,
        store.checkpoint("scoring"),
        schedule,
        strip_mentions,
        failures,
    )
    try:
        if schedule.every is None:
            wait_for(scoring_query)
        if isinstance(topic, FolderTopic):
            # Each scoring task publishes its own file, so the messages need no repartitioning.
            schedule = replace(schedule, tasks=None)
        messages = topic.stream(store.spark)
        wait_for(
            scoring_query,
            start_storing(messages, store, interval, schedule, time_mode, notices),
        )
    finally:
        scoring_query.stop()


def with_bucket_time(
    messages: DataFrame, mode: str, interval: int = clock.MINUTE
) -> DataFrame:
    """Set `ts` to the timestamp used to assign each message to a time bucket.

    `event` keeps the time it was sent, so a replay produces the same tables. `arrival` uses the
    time it reached the log. `processing` assigns the whole micro-batch to the interval that has
    just ended.
    """
    if mode not in TIME_MODES:
        raise ValueError(f"the time mode must be one of {TIME_MODES}, not {mode!r}")
    previous_interval_ts = F.current_timestamp() - F.make_dt_interval(
        secs=F.lit(interval)
    )
    ts_by_mode = {
        "event": F.col("ts"),
        "arrival": F.col("arrived_at"),
        "processing": previous_interval_ts,
    }
    return messages.withColumn("ts", ts_by_mode[mode])


def start_history(
    messages: DataFrame,
    store: Store,
    interval: int = clock.MINUTE,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Run only the part of `start_storing` that updates the history and the snapshot.

    Shares a checkpoint with `start_storing`, because both update the same running sums.
    """
    write_batch = _make_history_writer(store, interval, schedule)
    return start_foreach_batch(
        messages, write_batch, store.checkpoint("storing"), schedule
    )


def start_archive(
    messages: DataFrame,
    store: Store,
    interval: int = clock.MINUTE,
    schedule: Schedule = AVAILABLE_NOW,
    notices: DataFrame | None = None,
) -> StreamingQuery:
    """Run only the part of `start_storing` that stores texts: the archive and the quarantine."""
    writers = [_make_archive_writer(store, interval, schedule)]
    return _start_writers(messages, notices, writers, store, "archive", schedule)


def _start_writers(
    messages: DataFrame,
    notices: DataFrame | None,
    writers: Sequence[BatchWriter],
    store: Store,
    checkpoint_name: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Apply each batch's deletion `notices`, then decode it once for the quarantine and `writers`."""
    rejected_table = store.table(REJECTED)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        compact_when_due(schedule, batch_id, rejected_table)
        with cached(decode_for_storage(batch_df)) as decoded_df:
            # This also materializes the cache; otherwise concurrent writers might each read the log.
            quarantine(store, decoded_df)
            in_parallel(
                batch_df.sparkSession,
                lambda writer: writer(decoded_df, batch_id),
                writers,
            )

    def erase_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
        compact_when_due(schedule, batch_id, store.table(WITHDRAWN))
        with cached(batch_df):
            if not side(batch_df, "notice").isEmpty():
                erase_posts(store, side(batch_df, "notice"))
            write_batch(side(batch_df, "message"), batch_id)

    if notices is None:
        return start_foreach_batch(
            messages, write_batch, store.checkpoint(checkpoint_name), schedule
        )
    combined_df = union_streams(message=messages, notice=notices)
    return start_foreach_batch(
        combined_df, erase_and_write_batch, store.checkpoint(checkpoint_name), schedule
    )


def _make_history_writer(
    store: Store, interval: int, schedule: Schedule
) -> BatchWriter:
    sums_table = store.table(MINUTE_SUMS)
    snapshot_updater = _SnapshotUpdater(store)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        compact_when_due(schedule, batch_id, store.history, sums_table.before(batch_id))
        with cached(
            aggregate_score_sums(for_history(schedule.in_time(messages)), interval)
        ) as increments_df:
            if not (minutes := collect_distinct_times(increments_df, "timestamp")):
                return
            totals_df = add_stored_totals(
                increments_df, sums_table.before(batch_id), minutes
            )
            stored_df = sums_table.upsert_and_read(totals_df, batch_id)
        snapshot_updater.follow(
            store.history.upsert(with_means(stored_df)), minutes[-1]
        )

    return write_batch


def _make_archive_writer(
    store: Store, interval: int, schedule: Schedule
) -> BatchWriter:
    def write_batch(messages: DataFrame, batch_id: int) -> None:
        compact_when_due(schedule, batch_id, store.archive)
        store.archive.upsert(
            build_archive_rows(exclude_withdrawn_posts(store, messages), interval)
        )

    return write_batch


class _SnapshotUpdater:
    """Copies the history's latest minute to the current table.

    A batch holds only the keywords that changed, so the minute is read back from the history. The
    scan starts at the write in which the latest minute first appeared, so its cost scales with
    the batch rather than the whole day.
    """

    def __init__(self, store: Store) -> None:
        self._store = store
        self._first_write = 0

    def follow(self, version: int, last_minute: int) -> None:
        """Replace the snapshot if `last_minute`, written at `version`, is the latest minute."""
        history = self._store.history.listed()
        # File statistics let the scan skip this write and any that end before its last minute.
        latest_other_row = (
            history.written_since(self._first_write)
            .read_all_versions()
            .filter(F.col("day").isin(history.days()[-1:]))
            .filter(
                (F.col("_version") != version) & (F.col("timestamp") >= last_minute)
            )
            .select("timestamp", "_write")
            .orderBy(F.desc("timestamp"), "_write")
            .first()
        )
        # A write id is read from the clock just after its version, so the version is a lower bound.
        latest_minute, first_write = latest_other_row or (last_minute, version)
        if latest_minute == last_minute:
            self._first_write = first_write
            recent_history = history.written_since(first_write)
            self._store.current.replace(
                recent_history.read_between("timestamp", latest_minute)
            )
