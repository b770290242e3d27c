"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from moodtide.operators import buckets, highlights, scoring
from moodtide.operators.percentiles import exact_percentiles
from moodtide.operators.relational import skew_join
from moodtide.operators.spans import merge_spans
from moodtide.operators.tracks import match_tracks
from moodtide.plans.history.rivals import keyword_head_to_head
from moodtide.plans.history.series import hourly_pivot, minute_pivot
from moodtide.plans.registry import discover_jobs
from moodtide.sources.datasets import read_table
from tests.builders import (
    get_final_plan,
    lexicon_model,
    minute,
    collect_sorted_rows,
    table,
)


@pytest.fixture
def large_cluster(spark):
    """Return a session that simulates large tables: no auto-broadcast, low AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    return session


def test_messages_are_parsed_once_and_partially_aggregated_before_single_shuffle(
    spark, odd_dir
):
    plan = get_final_plan(
        buckets.build_history_rows(read_table(spark, odd_dir, "messages"))
    )
    assert plan.count("from_json") == plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "ReadSchema: struct<key:string,value:string,ts:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(ts)]" in plan


def test_posts_are_matched_and_scored_without_shuffle_or_python_udf(
    large_cluster, odd_dir
):
    posts, tracks = (
        read_table(large_cluster, odd_dir, name) for name in ("posts", "tracks")
    )
    scored = scoring.filter_succeeded(
        scoring.score_posts(posts, tracks, lexicon_model(large_cluster))
    )
    downstream_plan, scan = get_final_plan(scored).split("FileScan", 1)
    assert "posts.parquet" in scan.splitlines()[0]
    assert "Exchange" not in downstream_plan and "Python" not in downstream_plan
    assert downstream_plan.count("regexp_extract_all(lower(text") == 1
    assert re.search(r"PushedFilters: \[.*IsNotNull\(text\).*EqualTo\(is_retweet", scan)


def test_tracks_over_size_limit_are_not_broadcast(large_cluster, odd_dir):
    posts, tracks = (
        read_table(large_cluster, odd_dir, name) for name in ("posts", "tracks")
    )
    assert "Broadcast" not in get_final_plan(
        match_tracks(posts, tracks, max_broadcast_bytes=10)
    )


def test_head_to_head_pushes_down_keyword_filter_and_prunes_columns(spark, odd_dir):
    scans = re.findall(
        "FileScan.*", get_final_plan(keyword_head_to_head(spark, odd_dir))
    )
    assert scans and all(
        "EqualTo(keyword," in scan and "weighted" not in scan for scan in scans
    )


@pytest.mark.parametrize("chart", [minute_pivot, hourly_pivot])
def test_pivot_avoids_global_sort(spark, odd_dir, chart):
    assert "rangepartitioning" not in get_final_plan(chart(spark, odd_dir))


@pytest.mark.parametrize(
    ("name", "large_table"),
    [
        ("sampled_sentiment_estimate", "posts"),
        ("share_of_voice", "keyword_history"),
        ("history_outages", "keyword_history"),
    ],
)
def test_large_table_is_scanned_once(spark, odd_dir, name, large_table):
    assert (
        get_final_plan(discover_jobs()[name](spark, odd_dir)).count(
            f"/{large_table}.parquet"
        )
        == 1
    )


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir):
    plan = get_final_plan(
        highlights.get_most_extreme_posts(read_table(spark, odd_dir, "messages"))
    )
    assert re.findall(r"row_number\(\), (\d+), Partial", plan) == ["5", "1"]


def test_compacted_table_is_read_without_shuffle(spark, store):
    store.history.load(table(spark, "keyword_history", [minute(0), minute(-1)]))
    assert "Exchange" not in get_final_plan(store.history.read())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations(large_cluster, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    df = large_cluster.range(150_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("load")
    )
    key_counts = df.groupBy("key").count().filter("count > 1")
    assert "skew=true" in get_final_plan(
        skew_join(df, key_counts, ["key"], how).groupBy("key").max()
    )


def test_percentiles_are_exact_across_full_value_range(spark):
    values = sorted(
        [*range(-3, 40), *(sign * 7**power for power in range(22) for sign in (1, -1))]
    )
    frequencies = spark.range(1).select("id", F.explode(F.lit(values)).alias("value"))
    percents = {f"p{percent}": percent for percent in (1, 10, 25, 50, 75, 99, 100)}
    (actual,) = collect_sorted_rows(
        exact_percentiles(frequencies.withColumn("rows", F.lit(1)), "id", percents)
    )
    assert actual[1:] == tuple(
        values[(len(values) * p + 99) // 100 - 1] for p in percents.values()
    )


def test_multi_block_span_merges_with_contained_spans(spark):
    spans = spark.sql("""SELECT 'tea' AS keyword, *, 1 AS spans
           FROM VALUES (5, 340), (150, 151), (250, 250), (342, 342), (345, 345), (399, 399),
                       (401, 401)
           AS given(start, end)""")
    merged = merge_spans(spans, gap=2, block=100, measures={"spans": F.sum})
    assert collect_sorted_rows(merged, "start", "end", "spans") == [
        (5, 342, 4),
        (345, 345, 1),
        (399, 401, 2),
    ]
