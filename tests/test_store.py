"""Tests for keyed tables, the store, and their maintenance jobs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from moodtide.operators import buckets, reports
from moodtide.session import cached
from moodtide.sources import maintenance, tables
from moodtide.sources.store import Store
from tests.builders import (
    MIDNIGHT,
    dump_store_contents,
    at,
    data_files,
    local_path,
    message,
    minute,
    collect_sorted_rows,
    table,
)

MINUTES_PER_DAY = 1440


@pytest.fixture
def history(spark):
    return lambda *rows: table(spark, "keyword_history", rows)


def read_volumes_by_minute(store):
    rows = collect_sorted_rows(store.history.read(), "timestamp", "count")
    assert len(rows) == len(dict(rows))
    return {(timestamp - MIDNIGHT) // 60: count for timestamp, count in rows}


def make_archived_post(post_id, day, text):
    noon = f"2024-01-0{day} 12:00:00"
    return {"day": f"2024010{day}", "timestamp": noon, "id": post_id, "text": text}


def reopen_store(store):
    """Drop the store's catalog entries and reopen it, simulating a new process."""
    store.spark.sql(f"DROP DATABASE {store.namespace} CASCADE")
    return Store(store.spark, store.root, store.namespace).create()


def test_upsert_replaces_whole_rows_and_preserves_other_partitions(store, history):
    store.history.load(history(minute(-1, "1", 5), minute(0, "1", 5)))
    original_files = data_files(store.history.location, "20240101")
    version = store.history.upsert(history(minute(0, None, 2), minute(1, "2", 3)))
    assert collect_sorted_rows(
        store.history.read_changes(version), "count", "sentiment", "change"
    ) == [
        (2, None, "replaced"),
        (3, "2.000", "inserted"),
        (5, "1.000", "kept"),
    ]
    assert data_files(store.history.location, "20240101") == original_files != set()
    assert store.history.unsettled_days() == ["20240102"]


def test_read_is_isolated_from_later_writes(store, history):
    store.history.upsert(history(minute(0, "0", 1)))
    earlier_df = store.history.read()
    store.history.upsert(history(minute(0, "0", 2)))
    assert collect_sorted_rows(earlier_df, "count") == [(1,)]
    assert collect_sorted_rows(store.history.read(), "count") == [(2,)]


def test_rereading_listed_table_does_not_invalidate_cache(store, history):
    store.history.upsert(history(minute(0, "0", 1)))
    listed_table = store.history.listed()
    with cached(listed_table.read()) as cached_df:
        assert cached_df.count() == 1
        # Deliberately corrupt the files so that any recomputation fails.
        for file in data_files(store.history.location):
            file.write_text("unreadable")
        listed_table.read_at("timestamp", [MIDNIGHT])
        assert collect_sorted_rows(cached_df, "count") == [(1,)]


def test_file_listing_includes_writes_from_other_sessions(spark, store):
    assert not store.history.listed().has_files()
    other_store = Store(spark.newSession(), store.root, store.namespace)
    for count in (1, 2):
        other_store.history.upsert(
            table(other_store.spark, "keyword_history", [minute(0, "0", count)])
        )
        listed_table = store.history.listed()
        assert listed_table.has_files() and collect_sorted_rows(
            listed_table.read(), "count"
        ) == [(count,)]


def test_backfill_is_idempotent(spark, store):
    messages_df = table(
        spark, "messages", [message(1, 0, 1.0), message(2, 5, 0.0), message("x", 5)]
    )

    def run_backfill():
        maintenance.backfill_history(store, messages_df)
        maintenance.backfill_archive(store, messages_df)
        target_tables = (
            store.history,
            store.archive,
            maintenance.quarantine(store, messages_df),
        )
        return [collect_sorted_rows(target.read()) for target in target_tables]

    first_result = run_backfill()
    assert list(map(len, first_result)) == [1, 2, 1]
    assert run_backfill() == first_result


def test_archive_keeps_latest_arrival_unless_overwritten_by_backfill(spark, store):
    def make_messages(delay):
        return table(
            spark, "messages", [message(1, 0, delay=delay, text=f"after {delay}")]
        )

    for delay in (5, 9, 7):
        store.archive.upsert(buckets.build_archive_rows(make_messages(delay)))
    assert collect_sorted_rows(store.archive.read(), "text") == [("after 9",)]
    maintenance.backfill_archive(store, make_messages(3))
    assert collect_sorted_rows(store.archive.read(), "text") == [("after 3",)]


def test_failed_replace_never_empties_snapshot(spark, store, history, monkeypatch):
    store.current.replace(history(minute(0, keyword="old")))
    failing_df = history(minute(0)).withColumn("keyword", F.raise_error("power cut"))
    with pytest.raises(Exception, match="power cut"):
        store.current.replace(failing_df)
    assert collect_sorted_rows(store.current.read(), "keyword") == [("old",)]

    def fail_during_table_overwrite(writer, name, overwrite):
        spark.sql(f"INSERT OVERWRITE {name} SELECT raise_error('power cut'), 0, 0, 0")

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "insertInto", fail_during_table_overwrite)
        with pytest.raises(Exception, match="power cut"):
            store.current.replace(history(minute(0, keyword="saved")))
    assert collect_sorted_rows(store.current.read(), "keyword") == [("saved",)]
    store.current.replace(history(minute(0, keyword="new")))
    assert collect_sorted_rows(store.current.read(), "keyword") == [("new",)]


def test_erasure_purges_text_from_all_files_after_interrupted_rewrite(
    spark, store, monkeypatch
):
    messages_df = table(
        spark, "messages", [message(1, 0, 9, text="withdrawn"), message(2, 0, 9)]
    )
    maintenance.backfill_archive(store, messages_df)
    maintenance.quarantine(store, messages_df)
    with monkeypatch.context() as patch:
        patch.setattr(tables, "in_parallel", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.archive.rewrite(["20240102"])
    assert dump_store_contents(store).count("withdrawn") == 3

    maintenance.erase_posts(
        store, table(spark, "deletion_notices", [{"post_id": 1, "ts": at(0)}])
    )
    maintenance.backfill_archive(store, messages_df)
    assert "withdrawn" not in dump_store_contents(store)
    assert collect_sorted_rows(store.archive.read(), "id") == [(2,)]
    assert collect_sorted_rows(
        maintenance.quarantine(store, messages_df).read(), "key"
    ) == [("2",)]


def test_backfill_into_downsampled_hour_is_counted_exactly_once(store, history):
    store.history.load(history(minute(-2 * MINUTES_PER_DAY, "1", 4), minute(0, "0", 5)))
    maintenance.downsample(store)
    expected = [("2023123100", 104, 4 / 104, "hour"), ("2024010200", 5, 0, "minute")]
    report_sql = "SELECT datetime, count, sentiment, grain FROM keyword_hours"
    for _ in range(2):
        store.history.upsert(history(minute(-2 * MINUTES_PER_DAY + 1, None, 100)))
        assert collect_sorted_rows(store.sql(report_sql)) == expected
        maintenance.downsample(store)
        assert collect_sorted_rows(store.sql(report_sql)) == expected
    assert read_volumes_by_minute(store) == {0: 5}


def test_highest_batch_id_takes_precedence_even_after_compaction(store, history):
    for batch_id in (1, 3, 2):
        store.history.upsert(
            history(minute(-1, "0", batch_id), minute(0, "0", batch_id)), batch_id
        )
    latest_day_files = data_files(store.history.location, "20240102")

    assert maintenance.compact_closed_days(store.history) == ["20240101"]
    (compacted_file,) = data_files(store.history.location, "20240101")
    assert pq.read_metadata(compacted_file).num_rows == 1
    assert data_files(store.history.location, "20240102") == latest_day_files
    assert maintenance.compact_closed_days(store.history) == []

    store.history.upsert(history(minute(-1, "0", 2)), 2)
    assert read_volumes_by_minute(store) == {-1: 3, 0: 3}


def test_supersede_deletes_missing_keys_and_before_reads_prior_version(store, history):
    store.history.upsert(history(minute(0), minute(1), minute(2)), 0)
    store.history.supersede(
        history(minute(0), minute(1)), history(minute(1, "0", 7)), 1
    )
    assert read_volumes_by_minute(store) == {1: 7, 2: 1}
    assert collect_sorted_rows(store.history.before(1).read(), "count") == [(1,)] * 3


def test_interrupted_compaction_loses_no_rows(spark, store, history, monkeypatch):
    for count in (1, 2):
        store.history.upsert(
            history(*(minute(n, "0", count) for n in (-MINUTES_PER_DAY - 1, -count, 0)))
        )
    expected = read_volumes_by_minute(store)
    original_parquet = DataFrameWriter.parquet

    def fail_during_partition_overwrite(writer, path, **options):
        if path.endswith("day=20240101"):
            failing_df = spark.range(1).selectExpr(
                "CAST(raise_error('power cut') AS INT) AS x"
            )
            writer = failing_df.write
        original_parquet(writer, path, **options)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", fail_during_partition_overwrite)
        with pytest.raises(Exception, match="power cut"):
            maintenance.compact_closed_days(store.history)
    assert data_files(store.history.location, "20240101") == set()
    assert read_volumes_by_minute(store) == expected

    store = reopen_store(store)
    assert read_volumes_by_minute(store) == expected
    maintenance.compact_closed_days(store.history)
    assert read_volumes_by_minute(store) == expected
    assert store.history.unsettled_days() == ["20240102"]
    (staging_dir,) = local_path(store.root).glob("_rewrites/*/*")
    assert (staging_dir / "_RESTORED").exists()


def test_deleted_posts_are_purged_from_data_files(spark, store):
    posts = [
        make_archived_post(1, 1, "withdrawn"),
        make_archived_post(1, 2, "withdrawn"),
        make_archived_post(2, 2, "stays"),
    ]
    store.archive.load(
        table(spark, "post_archive", [*posts, make_archived_post(3, 3, "stays")])
    )
    store.archive.upsert(
        table(spark, "post_archive", [make_archived_post(1, 2, "withdrawn, edited")])
    )
    original_files = data_files(store.archive.location, "20240103")
    notices_df = table(
        spark, "deletion_notices", [{"post_id": n, "ts": at(0)} for n in (1, 1, 99)]
    )

    assert maintenance.delete_posts(store.archive, notices_df) == [
        "20240101",
        "20240102",
    ]
    files = local_path(store.root).rglob("*.parquet")
    stored_texts = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert stored_texts == ["stays", "stays"]
    assert data_files(store.archive.location, "20240103") == original_files
    assert maintenance.delete_posts(store.archive, notices_df) == []
    assert collect_sorted_rows(reopen_store(store).archive.read(), "id") == [(2,), (3,)]


def test_downsampling_is_resumable_and_idempotent(store, history, monkeypatch):
    old_rows = [
        minute(-2 * MINUTES_PER_DAY, "1", 1),
        minute(-2 * MINUTES_PER_DAY + 59, "-1", 3),
    ]
    store.history.load(
        history(*old_rows, minute(-MINUTES_PER_DAY, "0", 2), minute(0, "0", 5))
    )
    expected = [("hour", 4, -0.5), ("minute", 2, 0.0), ("minute", 5, 0.0)]

    def collect_both_grains():
        return collect_sorted_rows(
            maintenance.read_both_grains(store), "grain", "count", "sentiment"
        )

    with monkeypatch.context() as patch:
        patch.setattr(type(store.history), "rewrite", lambda *_: None)
        maintenance.downsample(store)
    assert collect_both_grains() == expected
    assert maintenance.downsample(store) == ["20231231"]
    assert maintenance.downsample(store) == []
    assert collect_both_grains() == expected
    assert read_volumes_by_minute(store) == {-MINUTES_PER_DAY: 2, 0: 5}


def test_hourly_report_refresh_writes_only_affected_hours(store, history):
    store.history.load(
        history(minute(0, "1"), minute(60, "1"), minute(61, "1", keyword="rain"))
    )
    report = maintenance.build_hourly_report(store)
    updates_df = history(minute(60, "-1"), minute(62, "0"), minute(180, "2"))
    for _ in range(2):
        version = maintenance.refresh_hourly_report(store, updates_df)
        assert report.read_all_versions().filter(f"_version = {version}").count() == 2
        columns = "keyword", "hour", "count", "sentiment"
        rebuilt_df = reports.roll_up_hourly(store.history.read())
        assert collect_sorted_rows(report.read(), *columns) == collect_sorted_rows(
            rebuilt_df, *columns
        )


def test_snapshot_can_be_rebuilt_for_any_minute(store, history):
    assert maintenance.rebuild_snapshot(store) is None
    store.history.load(history(minute(-1, keyword="rain"), minute(-1), minute(3)))
    assert maintenance.rebuild_snapshot(store, MIDNIGHT - 60) == MIDNIGHT - 60
    assert collect_sorted_rows(store.current.read(), "keyword") == [("rain",), ("tea",)]
    assert maintenance.rebuild_snapshot(store) == MIDNIGHT + 180
    assert collect_sorted_rows(store.current.read(), "keyword") == [("tea",)]


def test_range_scan_prunes_day_partitions(store, history):
    store.history.load(
        history(
            *(
                minute(n, "0", k + 1)
                for k, n in enumerate((-1, 0, 1, 2, MINUTES_PER_DAY))
            )
        )
    )
    store.history.upsert(
        history(minute(-1), minute(1, "0", 9), minute(MINUTES_PER_DAY))
    )
    result_df = maintenance.scan_keyword_range(
        store.history, "tea", MIDNIGHT, MIDNIGHT + 120
    )
    assert [(row.recency, row["count"]) for row in result_df.collect()] == [
        (1, 9),
        (2, 2),
    ]
    scanned_files = set(map(local_path, result_df.inputFiles()))
    assert scanned_files == data_files(store.history.location, "20240102")


def test_files_are_sorted_by_keyword_then_descending_timestamp(store, history):
    store.history.load(
        history(*(minute(n, keyword=k) for n in (1, 3, 2) for k in "ba"))
    )
    (file,) = data_files(store.history.location)
    rows = pq.ParquetFile(file).read().to_pylist()
    sort_keys = [(row["keyword"], -row["timestamp"]) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_create_preserves_existing_rows_and_adds_missing_tables(spark, store, history):
    store.history.upsert(history(minute(0, "0", 1)))
    store.history.upsert(history(minute(0, "0", 4)))
    spark.sql(f"DROP TABLE {store.current.name}")
    assert store.create().current.exists()
    assert collect_sorted_rows(store.sql("SELECT keyword, count FROM keywords")) == [
        ("tea", 4)
    ]
    assert collect_sorted_rows(
        store.describe().select("table_name", "table_rows").distinct()
    ) == [
        ("keyword_current", 0),
        ("keyword_history", 1),
        ("post_archive", 0),
    ]


def test_store_path_supports_special_characters(spark, tmp_path, history):
    store = Store(spark, str(tmp_path / "ann's store"), "awkward").create().create()
    for count in (1, 2):
        store.history.upsert(history(minute(-1, "0", count), minute(0)))
    maintenance.compact_closed_days(store.history)
    assert read_volumes_by_minute(reopen_store(store)) == {-1: 2, 0: 1}


def test_rejects_conflicting_or_invalid_namespace(spark, store, tmp_path):
    with pytest.raises(ValueError, match="belongs to"):
        Store(spark, str(tmp_path), store.namespace).create()
    with pytest.raises(ValueError, match="not a valid namespace"):
        Store(spark, str(tmp_path), "two words")
