"""Tests that streaming output is the same regardless of batching, restarts and failures."""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from moodtide.functions import clock
from moodtide.models.custom import PythonModel
from moodtide.operators.tracks import TrackIndex, track_table
from moodtide.plans.registry import discover_jobs
from moodtide.sources.datasets import TABLE_SCHEMAS, read_table
from moodtide.sources.feed import stream_posts
from moodtide.sources.store import REJECTED
from moodtide.sources.topics import FolderTopic
from moodtide.streaming import (
    alerts,
    bursts,
    predictions,
    resends,
    services,
    trending,
)
from moodtide.streaming.runner import Schedule, wait_for
from tests.builders import (
    MIDNIGHT,
    dump_store_contents,
    arrow_table,
    at,
    data_files,
    lexicon_model,
    message,
    minute,
    post,
    raw_message,
    collect_sorted_rows,
    table,
)
from tests.comparison import assert_same_table, run_reference_sql

ALWAYS_COMPACT = Schedule(compact_every=1)


class StreamInputDirectory:
    """A file source directory to which tests write batches of one input table."""

    def __init__(self, spark, root: Path, name: str) -> None:
        self.name = name
        self.folder = root / name
        self.folder.mkdir()
        self.stream = spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
            str(self.folder)
        )

    def add(self, *rows: dict) -> None:
        temp_file = self.folder / "_draft"
        pq.write_table(arrow_table(self.name, rows), temp_file)
        temp_file.rename(self.folder / f"{time.time_ns()}.parquet")

    def shuffled_parts(self, data_dir: str, num_batches: int = 2) -> list[list[dict]]:
        rows = pq.read_table(f"{data_dir}/{self.name}.parquet").to_pylist()
        Random(1).shuffle(rows)
        return [rows[i::num_batches] for i in range(num_batches)]


def await_and_count_jobs(spark, query) -> int:
    """Wait for a streaming query and count its Spark jobs. AQE runs one job per stage."""
    wait_for(query)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))


@pytest.fixture
def log(spark, tmp_path) -> StreamInputDirectory:
    return StreamInputDirectory(spark, tmp_path, "messages")


@pytest.fixture
def feed(spark, tmp_path) -> StreamInputDirectory:
    return StreamInputDirectory(spark, tmp_path, "posts")


@pytest.fixture
def rough_ride(odd_dir, monkeypatch) -> Callable:
    """Stream a table out of order, with a restart, a failure after a batch write, and a retry."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_foreach_batch(writer, write_then_fail)

    def run_with_restarts(source: StreamInputDirectory, start_query: Callable) -> None:
        first_batch, second_batch = source.shuffled_parts(odd_dir)
        source.add(*first_batch)
        wait_for(start_query(source.stream))
        source.add(*second_batch)
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="power cut"):
                wait_for(start_query(source.stream))
        retry_query = start_query(source.stream)
        wait_for(retry_query)
        assert not retry_query.lastProgress.stateOperators

    return run_with_restarts


@pytest.fixture
def matches_job(odd_dir) -> Callable:
    def assert_matches_reference(actual_df, job_name: str) -> None:
        expected = run_reference_sql(discover_jobs()[job_name], odd_dir)
        assert expected.num_rows > 0
        assert_same_table(actual_df.select(*expected.column_names), expected)

    return assert_matches_reference


def test_trends_match_reference_after_failure_recovery(
    store, feed, rough_ride, matches_job
):
    rough_ride(
        feed,
        lambda posts: trending.start_trending(posts, store, schedule=ALWAYS_COMPACT),
    )
    trends = (
        store.table(trending.TRENDS)
        .read()
        .withColumn("datetime", clock.hour_key("hour"))
    )
    matches_job(trends, "stream_trending_hashtags")


def test_scoring_publishes_each_message_once(
    spark, odd_dir, store, feed, rough_ride, matches_job
):
    topic = FolderTopic(str(feed.folder.parent))
    tracks = read_table(spark, odd_dir, "tracks")
    model = lexicon_model(spark)
    checkpoint = store.checkpoint("scoring")
    rough_ride(
        feed,
        lambda posts: services.start_scoring(posts, tracks, model, topic, checkpoint),
    )
    services.run_both_services(feed.stream, tracks, model, topic, store)
    matches_job(store.history.read(), "stream_posts_to_history")
    assert not store.archive.read().isEmpty()
    assert not store.current.read().isEmpty()


@pytest.fixture
def both_services(spark, store, feed, monkeypatch) -> Callable:
    """Run both services with three tasks and return the physical plans of their batch reads."""

    def run(topic) -> list[str]:
        monkeypatch.setattr(services, "wait_for", wait_spy := Mock(wraps=wait_for))
        tracks = track_table(spark, ["tea"])
        model = lexicon_model(spark)
        schedule = Schedule(tasks=3)
        services.run_both_services(
            feed.stream, tracks, model, topic, store, schedule=schedule
        )
        return [query._jsq.explainInternal(False) for query in wait_spy.call_args.args]

    return run


def test_posts_are_filtered_then_repartitioned_once(spark, store, feed, both_services):
    feed.add(
        *[post(1, "good tea")] * 2,
        post(2, "good tea", lang="EN", author_id=None),
        post(3, None),
        post(4, ""),
        *(post(5, "bad tea", lang=lang) for lang in ("de", None)),
        *(post(6, "bad tea", is_retweet=is_retweet) for is_retweet in (True, None)),
    )
    scoring_plan, storage_plan = both_services(
        topic := FolderTopic(str(feed.folder.parent))
    )
    assert collect_sorted_rows(topic.read(spark), "key") == [("1",), ("1",), ("2",)]
    assert collect_sorted_rows(store.history.read(), "count", "sentiment") == [
        (3, "0.500")
    ]
    assert collect_sorted_rows(store.current.read(), "count") == [(3,)]
    assert collect_sorted_rows(store.archive.read(), "id") == [(1,), (2,)]
    assert re.search(
        r"RoundRobinPartitioning\(3\).*EqualTo\(is_retweet", scoring_plan, re.DOTALL
    )
    assert "author_id" not in scoring_plan
    assert "Exchange" not in storage_plan


def test_messages_from_partitioned_topic_are_still_repartitioned(feed, both_services):
    feed.add(post(1, "good tea"))
    folder_topic = FolderTopic(str(feed.folder.parent))
    _, storage_plan = both_services(
        Mock(publish=folder_topic.publish, stream=folder_topic.stream)
    )
    assert "RoundRobinPartitioning(3)" in storage_plan


def test_batch_without_eligible_posts_writes_no_rows(store, feed, both_services):
    feed.add(post(1, "good tea", is_retweet=True))
    both_services(FolderTopic(str(feed.folder.parent)))
    assert all(
        target.read().isEmpty()
        for target in (store.history, store.current, store.archive)
    )


def test_predictions_join_to_posts_regardless_of_arrival_order(
    spark, odd_dir, store, feed, rough_ride, matches_job
):
    prediction_source = StreamInputDirectory(
        spark, feed.folder.parent, "post_predictions"
    )
    batches = prediction_source.shuffled_parts(odd_dir)

    def start_query(posts):
        if batches:
            prediction_source.add(*batches.pop())
        return predictions.start_prediction_join(
            posts, prediction_source.stream, store, schedule=ALWAYS_COMPACT
        )

    rough_ride(feed, start_query)
    matches_job(predictions.read_joined_posts(store), "stream_join_predictions")


def test_deleted_posts_are_purged_and_not_reingested(spark, store, tmp_path, log):
    notices = StreamInputDirectory(spark, tmp_path, "deletion_notices")

    def ingest_and_read_archived_ids(*keys):
        log.add(*(message(key, 0, 9, text=f"secret {key}") for key in keys))
        wait_for(services.start_storing(log.stream, store, notices=notices.stream))
        return [
            post_id for (post_id,) in collect_sorted_rows(store.archive.read(), "id")
        ]

    assert ingest_and_read_archived_ids(1, 2) == [1, 2]
    notices.add({"post_id": 1, "ts": at(0)}, {"post_id": 3, "ts": at(-9 * clock.DAY)})
    assert ingest_and_read_archived_ids(4) == [2, 4]
    assert ingest_and_read_archived_ids(1, 3) == [2, 4]
    assert set(re.findall(r"secret (\d)", dump_store_contents(store))) == {"2", "4"}


def test_backlog_drains_in_bounded_batches_and_reuses_track_index(
    spark, store, feed, monkeypatch
):
    for post_id in range(3):
        feed.add(post(post_id, "good tea"))
    topic = FolderTopic(str(feed.folder.parent), batch_bytes=1)
    posts = stream_posts(spark, str(feed.folder), "parquet", batch_bytes=1)
    monkeypatch.setattr(TrackIndex, "of", Mock(wraps=TrackIndex.of))
    tracks = track_table(spark, ["tea"])
    checkpoint = store.checkpoint("scoring")
    wait_for(
        scoring_query := services.start_scoring(
            posts, tracks, lexicon_model(spark), topic, checkpoint
        )
    )
    wait_for(storage_query := services.start_storing(topic.stream(spark), store))
    assert scoring_query.lastProgress.batchId == 2 <= storage_query.lastProgress.batchId
    assert TrackIndex.of.call_count == 1
    assert collect_sorted_rows(store.history.read(), "count", "sentiment") == [
        (3, "0.500")
    ]


def test_failed_post_is_quarantined_without_stopping_stream(spark, tmp_path, feed):
    model = PythonModel(
        lambda: lambda sentence: [1 / sentence.count("good"), 0, 0, 0, 0]
    )
    topic = FolderTopic(str(tmp_path))
    failures_path = str(tmp_path / "failures")
    feed.add(post(1, "good tea"), post(2, "tea"), post(3, "tea is good"))
    tracks = track_table(spark, ["tea"])
    checkpoint = str(tmp_path / "checkpoint")
    query = services.start_scoring(
        feed.stream, tracks, model, topic, checkpoint, failures=failures_path
    )
    wait_for(query)
    assert collect_sorted_rows(topic.read(spark), "key") == [("1",), ("3",)]
    assert collect_sorted_rows(spark.read.parquet(failures_path), "id", "error") == [
        (2, "ZeroDivisionError: division by zero")
    ]


def test_only_latest_minute_updates_snapshot(spark, store, log):
    def ingest_and_read_snapshot(*rows):
        log.add(*rows)
        wait_for(services.start_history(log.stream, store))
        return collect_sorted_rows(store.current.read(), "keyword", "count")

    store.current.replace(table(spark, "keyword_current", [minute(0, keyword="old")]))
    assert ingest_and_read_snapshot(message(1, None)) == [("old", 1)]
    assert ingest_and_read_snapshot(message(1, 0), message(2, -1, keyword="rain")) == [
        ("tea", 1)
    ]
    assert ingest_and_read_snapshot(message(3, -1, keyword="rain")) == [("tea", 1)]
    assert ingest_and_read_snapshot(message(4, 59, keyword="rain")) == [
        ("rain", 1),
        ("tea", 1),
    ]
    assert ingest_and_read_snapshot(message(5, 60, keyword="rain")) == [("rain", 1)]


def test_running_service_aggregates_latest_minute_across_batches(store, log):
    query = services.start_history(log.stream, store, schedule=Schedule(every=1))

    def ingest_and_read_snapshot(*rows):
        log.add(*rows)
        query.processAllAvailable()
        return collect_sorted_rows(store.current.read(), "keyword", "count")

    try:
        assert ingest_and_read_snapshot(
            message(1, 0, keyword="sun"), message(2, 60)
        ) == [("tea", 1)]
        assert ingest_and_read_snapshot(message(None, 61, keyword="rain")) == [
            ("rain", 0),
            ("tea", 1),
        ]
        assert ingest_and_read_snapshot(message(3, -clock.DAY)) == [
            ("rain", 0),
            ("tea", 1),
        ]
        assert ingest_and_read_snapshot(message(2, 62, keyword="rain")) == [
            ("rain", 1),
            ("tea", 1),
        ]
        assert ingest_and_read_snapshot(
            message(4, 63), message(5, clock.DAY, keyword="sun")
        ) == [("sun", 1)]
    finally:
        query.stop()


def test_storing_batch_with_malformed_messages_runs_no_extra_jobs(spark, store, log):
    # These malformed messages are synthetic test data.
    malformed = (
        raw_message(2, None),
        raw_message(3, ""),
        message(4, None),
        message(5, 0, keyword=None),
    )
    log.add(
        message(1, 0, 1.0),
        message(1, 1, 1.0, text=None),
        message(None, 2, -0.5),
        *malformed,
    )
    job_count = await_and_count_jobs(spark, services.start_storing(log.stream, store))
    assert collect_sorted_rows(store.history.read(), "count", "sentiment") == [
        (2, "0.500")
    ]
    assert collect_sorted_rows(store.current.read(), "count", "sentiment") == [
        (2, "0.500")
    ]
    assert collect_sorted_rows(store.archive.read(), "id", "text") == [(1, None)]
    assert collect_sorted_rows(
        store.table(REJECTED).read().groupBy("reason").count()
    ) == [
        ("bad_json", 4),
        ("bad_key", 1),
        ("no_keyword", 2),
        ("no_time", 2),
    ]
    job_budget = {"quarantine": 1, "archive": 2, "sums": 6, "history": 1, "snapshot": 3}
    assert 0 < job_count <= sum(job_budget.values())


def test_messages_are_read_once_and_restart_resumes_from_checkpoint(spark, store, log):
    def run_and_count_input_rows():
        query = services.start_storing(log.stream, store)
        wait_for(query)
        return sum(progress.numInputRows for progress in query.recentProgress)

    log.add(message(1, 0), message(2, 10))
    assert run_and_count_input_rows() == 2
    log.add(message(3, 40))
    assert run_and_count_input_rows() == 1
    files = data_files(store.history.location)
    assert run_and_count_input_rows() == 0
    assert data_files(store.history.location) == files
    assert collect_sorted_rows(store.history.read(), "count") == [(3,)]


def test_message_past_allowed_lateness_is_archived_but_excluded_from_history(
    store, log
):
    log.add(
        message(1, 10, delay=120),
        message(2, 600),
        message(3, 30, delay=121),
        message(4, 610),
    )
    wait_for(services.start_storing(log.stream, store, 60, Schedule(lateness=120)))
    assert collect_sorted_rows(store.history.read(), "timestamp", "count") == [
        (MIDNIGHT + 60, 1),
        (MIDNIGHT + 660, 2),
    ]
    assert collect_sorted_rows(store.current.read(), "count") == [(2,)]
    assert store.archive.read().count() == 4


def test_message_days_late_is_counted_and_rereads_only_its_partition(store, log):
    log.add(*(message(day, day * clock.DAY, 1.0) for day in range(3)))
    wait_for(services.start_history(log.stream, store))
    # Corrupt the middle day's partition so that any read of it fails.
    for file in data_files(store.table(services.MINUTE_SUMS).location, "20240103"):
        file.write_text("unreadable")
    log.add(message(7, 0, 0.0, delay=2 * clock.DAY), message(8, 2 * clock.DAY, 2.0))
    wait_for(services.start_history(log.stream, store))
    assert collect_sorted_rows(store.history.read(), "day", "count", "sentiment") == [
        ("20240102", 2, "0.500"),
        ("20240103", 1, "1.000"),
        ("20240104", 2, "1.500"),
    ]


def test_processing_time_assigns_backlog_to_one_bucket(store, log):
    log.add(message(1, 0), message(2, 5000), message(3, None))
    start_time = time.time()
    wait_for(services.start_storing(log.stream, store, time_mode="processing"))
    ((timestamp, count),) = collect_sorted_rows(
        store.history.read(), "timestamp", "count"
    )
    assert count == store.archive.read().count() == 3
    assert start_time - clock.MINUTE < timestamp <= time.time()


def test_service_runs_until_stopped(store, log):
    query = services.start_history(log.stream, store, schedule=Schedule(every=1))
    try:
        for count in (1, 2):
            log.add(message(count, 0))
            query.processAllAvailable()
            assert collect_sorted_rows(store.current.read(), "count") == [(count,)]
    finally:
        query.stop()


def test_deduplication_keeps_earliest_arrival_across_batches(store, log):
    for rows in ([message(1, 70, 1.0), message(1, 200, 2.0)], [message(1, -70, -1.0)]):
        log.add(*rows)
        wait_for(resends.start_history_without_resends(log.stream, store))
    assert collect_sorted_rows(store.history.read(), "timestamp", "sentiment") == [
        (MIDNIGHT - 60, "-1.000")
    ]


def test_first_batch_with_duplicates_is_ranked_and_aggregated_once(spark, store, log):
    # These malformed messages are synthetic test data.
    malformed = (
        raw_message(2, None),
        raw_message(2, ""),
        message(2, None),
        message(2, 0, 9.0),
    )
    duplicates = [message(1, 0, 1.0)] * 2 + [
        message(1, 70, 2.0),
        message(1, 1, None, keyword="rain"),
    ]
    log.add(
        *malformed,
        *duplicates,
        message(2, 5, text=None),
        message("", 6, 0.5),
        message(None, 7, 2.0),
    )
    job_count = await_and_count_jobs(
        spark, resends.start_history_without_resends(log.stream, store)
    )
    assert collect_sorted_rows(
        store.history.read(), "keyword", "count", "sentiment"
    ) == [
        ("rain", 1, None),
        ("tea", 3, "0.500"),
    ]
    job_budget = {
        "first copies": 2,
        "their minutes": 2,
        "history": 2,
        "counted messages": 1,
    }
    assert 0 < job_count <= sum(job_budget.values())


def test_deduplication_rewrites_only_affected_minutes(store, log):
    def ingest_and_read_history(*rows):
        log.add(*rows)
        wait_for(resends.start_history_without_resends(log.stream, store))
        history_rows = collect_sorted_rows(
            store.history.read(), "keyword", "timestamp", "count"
        )
        return [
            (keyword, window_end - MIDNIGHT, count)
            for keyword, window_end, count in history_rows
        ]

    assert ingest_and_read_history(message(None, 0)) == []
    tea_messages = (
        message(key, seconds) for key, seconds in enumerate((0, 60, 61, 120, 121))
    )
    ingest_and_read_history(*tea_messages, message(1, 60, keyword="rain"))
    assert ingest_and_read_history(
        message(0, 200), *(message(key, 1) for key in (1, 3, 4))
    ) == [
        ("rain", 120, 1),
        ("tea", 60, 4),
        ("tea", 120, 1),
    ]
    assert store.history.read_all_versions().filter("keyword = 'rain'").count() == 1


def test_late_messages_create_merge_and_retract_alerts(store, log):
    def ingest_and_read_alerts(score, *minute_offsets):
        log.add(*(message(1, 60 * offset - 1, score) for offset in minute_offsets))
        wait_for(alerts.start_alerts(log.stream, store))
        alert_rows = collect_sorted_rows(
            store.table(alerts.ALERTS).read(), "first_minute", "last_minute"
        )
        return [
            tuple((window_end - MIDNIGHT) // 60 for window_end in alert)
            for alert in alert_rows
        ]

    assert ingest_and_read_alerts(-0.2, *range(-9, 0), 1, 2) == [(-9, -1)]
    assert ingest_and_read_alerts(-1.0, 3) == [(-9, -1), (1, 3)]
    assert ingest_and_read_alerts(-1.0, 0) == [(-9, 3)]
    assert ingest_and_read_alerts(2.0, -7, 1) == [(-6, 0)]


def test_late_message_merges_two_sessions_into_burst(store, log):
    def ingest_and_read_bursts(*second_offsets):
        log.add(*(message(1, offset) for offset in second_offsets))
        wait_for(bursts.start_bursts(log.stream, store))
        bursts_df = store.table(bursts.BURSTS).read()
        return collect_sorted_rows(
            bursts_df.select(F.unix_seconds("first_ts").alias("start"), "messages")
        )

    assert ingest_and_read_bursts(-130, -120, 120, 125, 245.000001) == []
    assert ingest_and_read_bursts(0) == [(MIDNIGHT - 130, 5)]
    assert ingest_and_read_bursts(-250, 200) == [(MIDNIGHT - 250, 8)]
