from __future__ import annotations

import pytest

from moodtide.operators.tracks import (
    MAX_BROADCAST_TRACK_BYTES,
    match_tracks,
    track_table,
)
from moodtide.plans.posts.matching import track_match
from moodtide.sources.datasets import read_table
from tests.builders import post, collect_sorted_rows, table
from tests.comparison import assert_same_table, run_reference_sql


@pytest.mark.parametrize("broadcast_limit", [MAX_BROADCAST_TRACK_BYTES, 0])
def test_matching_rules(spark, broadcast_limit):
    coffee_track = "coffee, cold brew ,espresso"
    texts = [
        "#Tea, tea, TEA",
        "teapot",
        "Brew it cold",
        "cold tea",
        "espresso coffee",
        None,
        "",
    ]
    posts = table(
        spark, "posts", [post(post_id, text) for post_id, text in enumerate(texts)]
    )
    tracks = track_table(spark, ["tea", "tea", coffee_track, "", " , "])
    assert collect_sorted_rows(
        match_tracks(posts, tracks, broadcast_limit), "id", "keyword", "phrase"
    ) == [
        (0, "tea", "tea"),
        (2, coffee_track, "cold brew"),
        (3, "tea", "tea"),
        (4, coffee_track, "coffee"),
    ]


def test_non_broadcast_join_matches_reference(spark, any_dir):
    posts, tracks = (read_table(spark, any_dir, name) for name in ("posts", "tracks"))
    matches = match_tracks(posts, tracks, max_broadcast_bytes=-1).select(
        "id", "keyword", "phrase"
    )
    assert_same_table(matches, run_reference_sql(track_match, any_dir))
