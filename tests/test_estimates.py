"""Tests that sketch and sampling estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from moodtide.operators import opinion, sketches
from moodtide.plans.messages.insights import (
    approx_distinct_posts_rollup,
    approx_sentiment_quantiles,
)
from moodtide.plans.posts.matching import approx_distinct_authors
from moodtide.plans.posts.scores import sampled_sentiment_estimate
from moodtide.plans.posts.tags import approx_frequent_hashtags
from tests.builders import collect_sorted_rows
from tests.comparison import run_query


def assert_distinct_counts(estimated, exact):
    assert [row[:-1] for row in estimated] == [row[:-1] for row in sorted(exact)]
    expected = [row[-1] for row in sorted(exact)]
    assert [row[-1] for row in estimated] == pytest.approx(expected, rel=0.03)


def test_approx_distinct_authors(spark, any_dir):
    exact = run_query(
        any_dir,
        """WITH texts AS (SELECT * FROM posts)
           SELECT keyword, strftime(ts, '%Y%m%d'), count(*), count(DISTINCT author_id)
           FROM posts JOIN ${text_matches} USING (text) GROUP BY 1, 2""",
    )
    assert_distinct_counts(
        collect_sorted_rows(approx_distinct_authors(spark, any_dir)), exact
    )


def test_approx_distinct_posts_at_every_rollup_level(spark, any_dir):
    exact = run_query(
        any_dir,
        """SELECT ['keyword_day', 'keyword', 'day', 'all'][grouping(keyword, day) + 1],
                  coalesce(keyword, '*'), coalesce(day, '*'), count(*), count(DISTINCT key)
           FROM ${usable_messages} WHERE key IS NOT NULL
           GROUP BY CUBE (keyword, day) HAVING count(*) > 0""",
    )
    assert_distinct_counts(
        collect_sorted_rows(approx_distinct_posts_rollup(spark, any_dir)), exact
    )


def test_approx_sentiment_quantiles(spark, any_dir):
    exact = run_query(
        any_dir,
        "SELECT keyword, day, list_sort(list(sentiment)) FROM ${sentiment_messages} GROUP BY 1, 2",
    )
    estimated = collect_sorted_rows(approx_sentiment_quantiles(spark, any_dir))
    for row, (*key, values) in zip(estimated, sorted(exact), strict=True):
        assert row[:5] == (*key, len(values), values[0], values[-1])
        for estimate, quantile in zip(row[5:], (0.1, 0.5, 0.9), strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.002) * len(values) - 1
            )


def test_approx_frequent_hashtags(spark, any_dir):
    tags_sql = "SELECT unnest(list_distinct([lower(tag) FOR tag IN hashtags])) AS tag FROM posts"
    exact = dict(
        run_query(any_dir, f"SELECT tag, count(*) FROM ({tags_sql}) GROUP BY tag")
    )
    total = sum(exact.values())
    estimated = collect_sorted_rows(approx_frequent_hashtags(spark, any_dir))
    assert {row[0] for row in estimated} >= {
        tag for tag in exact if exact[tag] >= 0.005 * total
    }
    for tag, estimate, reported_total in estimated:
        assert reported_total == total
        assert exact[tag] >= 0.004 * total
        assert abs(estimate - exact[tag]) <= 0.001 * total


def test_frequent_hashtags_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    tag = (
        F.when(bucket < 50, "in")
        .when(bucket < 89, "out")
        .otherwise(F.col("id").cast("string"))
    )
    posts = spark.range(400_000, numPartitions=3).select(F.array(tag).alias("hashtags"))
    assert collect_sorted_rows(sketches.estimate_frequent_tags(posts)) == [
        ("in", pytest.approx(2000, abs=200), 400_000)
    ]


def test_sampled_sentiment_estimate(spark, any_dir):
    means_sql = (
        "SELECT keyword, count(*), avg(weighted) FROM ${tracked_posts} GROUP BY keyword"
    )
    exact = run_query(any_dir, means_sql)
    assert collect_sorted_rows(sampled_sentiment_estimate(spark, any_dir)) == [
        (
            keyword,
            count,
            min(count, 400),
            pytest.approx(mean, abs=0.2 if count > 400 else 1e-9),
        )
        for keyword, count, mean in sorted(exact)
    ]


def test_sampling_draws_duplicates_individually_and_is_deterministic(spark):
    copies = F.when(F.col("id") == 0, 5000).otherwise(1).alias("copies")
    matches = spark.range(10_001).select(F.lit("tea").alias("keyword"), "id", copies)
    sample = collect_sorted_rows(opinion.draw_sample(matches, 900), "id")
    other_ids = [post_id for (post_id,) in sample if post_id]
    assert len(sample) == 900
    assert len(other_ids) == len(set(other_ids)) == pytest.approx(600, abs=45)
    assert sum(other_ids) / len(other_ids) == pytest.approx(5000, abs=400)
    assert (
        collect_sorted_rows(opinion.draw_sample(matches.repartition(3), 900), "id")
        == sample
    )
