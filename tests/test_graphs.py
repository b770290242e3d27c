"""Tests for co-occurrence, connected components and random walks on graphs not in the sample feed."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from moodtide.operators.components import connected_components
from moodtide.operators.cooccurrence import LARGE_GROUP_SIZE
from moodtide.plans.messages.insights import keyword_overlap
from moodtide.plans.posts.tags import hashtag_topics, track_term_suggestions
from tests.builders import message, post, collect_sorted_rows, write_tables
from tests.comparison import assert_same_table, run_reference_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write typical posts plus posts with hundreds of tags and keywords, including duplicates."""
    rng = Random(0)
    tags = ["tea", *(f"t{i}" for i in range(6 * LARGE_GROUP_SIZE))]
    large_groups = [tags, *(rng.sample(tags, LARGE_GROUP_SIZE + 20) for _ in range(3))]
    small_groups = [
        rng.sample(tags[n : n + 4], 2) for n in rng.choices(range(90), k=900)
    ]
    groups = [*large_groups, large_groups[1], *small_groups]
    tables = {
        "posts": [
            post(post_id, "", hashtags=group) for post_id, group in enumerate(groups)
        ],
        "messages": [
            message(n, 0, keyword=tag)
            for n, group in enumerate(groups)
            for tag in group
        ],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize(
    "job", [hashtag_topics, track_term_suggestions, keyword_overlap]
)
def test_large_groups_are_not_truncated(spark, crowded_dir, job):
    assert_same_table(job(spark, crowded_dir), run_reference_sql(job, crowded_dir))


def test_connected_components_resolves_long_chains_across_partitions(spark):
    nodes = [f"n{i:04}" for i in range(600)]
    Random(0).shuffle(nodes)
    chains = nodes[:400], sorted(nodes[400:])
    edges = [{"a": a, "b": b} for chain in chains for a, b in zip(chain, chain[1:])]
    roots = connected_components(
        spark.createDataFrame(pa.Table.from_pylist(edges)).repartition(8)
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert collect_sorted_rows(roots) == sorted(expected)


def test_isolated_tag_retains_full_score(spark, tmp_path):
    posts = [post(1, "", hashtags=["tea"]), post(2, "", hashtags=["a", "b"])]
    scores = track_term_suggestions(spark, write_tables(tmp_path, {"posts": posts}))
    assert collect_sorted_rows(scores) == [("tea", 1.0)]
