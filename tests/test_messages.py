"""Tests for decoding, per-minute aggregation and reports, using messages around midnight."""

from __future__ import annotations

import math

import pytest

from moodtide.operators import buckets, messages, reports
from moodtide.plans.history.series import hourly_sentiment, minute_series
from moodtide.plans.messages.decoding import messages_to_hourly_report
from moodtide.sources.datasets import read_table
from tests.builders import MIDNIGHT, message, raw_message, collect_sorted_rows, table

# Synthetic payloads, some malformed, mapped to their history rejection reason (None if accepted).
MESSAGE_VALUE_CASES = {
    '{"keyword":"tea","sentiment":1}': None,
    ' {"extra":[{}],"sentiment":1,"keyword":"tea"}\n': None,
    '{"keyword":"tea","sentiment":"0.5"}': None,
    '{"keyword":"tea","sentiment":"Infinity"}': None,
    '{"keyword":17}': None,
    '{"keyword":"tea","sentiment":1e999}': "bad_score",
    '{"keyword":"tea","sentiment":NaN}': "bad_score",
    '{"keyword":"tea","sentiment":"high","weighted":"NaN"}': "bad_score",
    '{"keyword":null}': "no_keyword",
    "{}": "no_keyword",
    '{"keyword":"tea"': "bad_json",
    '{"keyword":"tea","sentiment":"high","tags":["a"': "bad_json",
    '{"keyword":"tea"}}': "bad_json",
    '{"keyword":"tea","sentiment":1,"weighted":1},null]} junk': "bad_json",
    '{}],"entries":[{"keyword":"tea"}': "bad_json",
    '{"keyword":"tea","sentiment":Infinity}': "bad_json",
    '{"keyword":"tea","extra":[-INF]}': "bad_json",
    '{"keyword":"tea","text":"\\" Infinity and INFO"}': None,
    '{"keyword":"tea"}]}': "bad_json",
    '{"keyword":"tea"},{"keyword":"tea"}': "bad_json",
    '{"keyword":"tea"} and more': "bad_json",
    "{'keyword':'tea'}": "bad_json",
    '[{"keyword":"tea"}]': "bad_json",
    "null": "bad_json",
    "": "bad_json",
}


@pytest.fixture
def log(spark):
    rows = [
        message(1, -110, 0.5, weighted=0.7),
        message(2, -55, 1.0, weighted=0.5),
        message(3, -40, 0.0, weighted=0.25),
        message(None, -30, 1.001, weighted=None, keyword="coffee"),
        message(4, -2, 0.0, weighted=-0.25),
        message(4, -1, 0.0, weighted=-0.25, keyword="coffee"),
        message(5, 0, -1.2, weighted=-1.25),
        message(6, 0, math.nan),
    ]
    return table(spark, "messages", rows)


def test_payload_must_be_a_single_valid_json_object(spark):
    log = table(
        spark, "messages", [raw_message(1, value) for value in MESSAGE_VALUE_CASES]
    )
    rejected = messages.get_rejected_messages(log).filter("target = 'history'")
    assert dict(collect_sorted_rows(rejected, "value", "reason")) == {
        v: r for v, r in MESSAGE_VALUE_CASES.items() if r
    }
    assert collect_sorted_rows(messages.for_history(log), "keyword", "sentiment") == [
        ("17", None),
        ("tea", None),
        *[("tea", None)] * 2,
        *[("tea", 1.0)] * 2,
    ]


@pytest.mark.parametrize(
    ("target", "accept"),
    [("history", messages.for_history), ("archive", messages.for_archive)],
)
def test_each_message_is_either_accepted_or_rejected(spark, odd_dir, target, accept):
    log = read_table(spark, odd_dir, "messages")
    rejected = collect_sorted_rows(
        messages.get_rejected_messages(log).filter(f"target = '{target}'"),
        "shard_offset",
    )
    assert sorted(
        collect_sorted_rows(accept(log), "shard_offset") + rejected
    ) == collect_sorted_rows(log, "shard_offset")


def test_sentence_count_does_not_decode_array_elements(spark):
    # Synthetic JSON arrays, some malformed, mapped to their expected length.
    lengths = {
        '[{"text":"a"},7,null]': 3,
        "[]": 0,
        "null": None,
        '"a"': None,
        "[": None,
    }
    expected = {
        f'{{"sentences":{entries}}}': length for entries, length in lengths.items()
    }
    log = table(spark, "messages", [raw_message(1, value) for value in expected])
    decoded = messages.decode(log, "sentence_count")
    assert dict(collect_sorted_rows(decoded, "value", "sentence_count")) == expected


def test_build_history_rows(log):
    assert collect_sorted_rows(buckets.build_history_rows(log)) == [
        ("coffee", "20240102", MIDNIGHT, "0.501", "-0.250", 1),
        ("tea", "20240101", MIDNIGHT - 60, "0.500", "0.700", 1),
        ("tea", "20240102", MIDNIGHT, "0.333", "0.167", 3),
        ("tea", "20240102", MIDNIGHT + 60, "-1.200", "-1.250", 1),
    ]


def test_bucket_interval_is_configurable(log):
    tea_history = buckets.build_history_rows(log, interval=300).filter(
        "keyword = 'tea'"
    )
    assert collect_sorted_rows(tea_history, "timestamp", "count") == [
        (MIDNIGHT, 4),
        (MIDNIGHT + 300, 1),
    ]


def test_hourly_series_is_weighted_average_of_rounded_minute_means(log):
    assert collect_sorted_rows(
        reports.hourly_series(buckets.build_history_rows(log))
    ) == [
        ("coffee", "2024010200", 1, 0.501, -0.25),
        ("tea", "2024010123", 1, 0.5, 0.7),
        ("tea", "2024010200", 4, -0.05025, -0.18725),
    ]


def test_snapshot_excludes_inactive_keywords(log):
    history = buckets.build_history_rows(log)
    assert collect_sorted_rows(reports.snapshot(history)) == [
        ("tea", "-1.200", "-1.250", 1, MIDNIGHT + 60)
    ]
    assert collect_sorted_rows(reports.snapshot(history, MIDNIGHT), "keyword") == [
        ("coffee",),
        ("tea",),
    ]
    assert reports.snapshot(history, MIDNIGHT + 120).isEmpty()


def test_archive_deduplicates_posts_matching_multiple_tracks(log):
    assert collect_sorted_rows(
        buckets.build_archive_rows(log), "id", "day", "timestamp", "keyword"
    ) == [
        (1, "20240101", "2024-01-01 23:59:00", "tea"),
        (2, "20240102", "2024-01-02 00:00:00", "tea"),
        (3, "20240102", "2024-01-02 00:00:00", "tea"),
        (4, "20240102", "2024-01-02 00:00:00", "coffee"),
        (5, "20240102", "2024-01-02 00:01:00", "tea"),
        (6, "20240102", "2024-01-02 00:01:00", "tea"),
    ]


@pytest.mark.parametrize(
    "report", [minute_series, hourly_sentiment, messages_to_hourly_report]
)
def test_reports_are_sorted_by_time_descending(spark, data_dir, report):
    times = report(spark, data_dir).toArrow()["datetime"].to_pylist()
    assert times == sorted(times, reverse=True)
    assert times[0] > times[-1]


def test_reports_register_history_view(spark, data_dir):
    total = hourly_sentiment(spark, data_dir).groupBy().sum("count").first()[0]
    assert spark.sql("SELECT sum(count) FROM keywords").first()[0] == total
