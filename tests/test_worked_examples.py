"""Test the reports on small inputs against manually calculated results."""

from __future__ import annotations

import pytest

from moodtide.plans.inputs import COFFEE
from moodtide.plans.registry import discover_jobs
from tests.builders import (
    MIDNIGHT,
    message,
    minute,
    post,
    collect_sorted_rows,
    write_tables,
)

EVE, DAY = "20240101", "20240102"
POSITIVE_PREDICTION = {"text": "a", "index": 3, "matrix": [0, 0, 0, 1, 0]}


def history(*rows):
    return {"keyword_history": rows}


def make_message_tables(*rows):
    return {"messages": rows}


def tracks(*keywords):
    return {
        "tracks": [
            {"track_id": n, "keyword": keyword} for n, keyword in enumerate(keywords)
        ]
    }


def archive(*rows):
    """Build the archive input from (keyword, text, minutes after midnight), with IDs from 0."""
    posts = [
        {
            "day": DAY,
            "timestamp": f"2024-01-02 00:0{offset}:00",
            "id": n,
            "keyword": keyword,
            "text": text,
        }
        for n, (keyword, text, offset) in enumerate(rows)
    ]
    return {"post_archive": posts}


def hours(keyword, *scores):
    """Build one history row per hour, starting one hour before midnight."""
    return [
        minute(60 * hour, score, 1, keyword) for hour, score in enumerate(scores, -1)
    ]


def make_volume_history(keyword, baseline_volume, current_volume):
    """Build 12 hours at `baseline_volume`, a 12-hour gap, then one hour at `current_volume`."""
    baseline_rows = (
        minute(60 * hour, "0", baseline_volume, keyword) for hour in range(-24, -12)
    )
    return [*baseline_rows, minute(0, "0", current_volume, keyword)]


def expected_confusion_row(rating, predicted):
    nonzero_cells = {(3, 2): (1, 0.5, 1), (3, 3): (1, 0.5, 0.5), (4, 3): (1, 1, 0.5)}
    empty_cell = 0, 0 if rating in (3, 4) else None, 0 if predicted in (2, 3) else None
    return rating, predicted, *nonzero_cells.get((rating, predicted), empty_cell)


EXAMPLES = {
    "minute_pivot": (
        history(
            minute(-1, "0.5"), minute(-1, "-1", 1, COFFEE), minute(0, "2", 1, "Tea")
        ),
        [
            ("2024-01-01 23:59:00", 0.5, 0.5, -1, -1),
            ("2024-01-02 00:00:00", *[None] * 4),
        ],
    ),
    "hourly_pivot": (
        history(
            minute(-1, "1", 0),
            minute(0, "1"),
            minute(9, None, 3),
            minute(1, "-1", 2, COFFEE),
        ),
        [(f"{EVE}23", *[None] * 4), (f"{DAY}00", 0.25, 0.25, -1, -1)],
    ),
    "daily_sentiment": (
        history(
            minute(-1, "1", 2), minute(0, "-1"), minute(1, None, 3), minute(2880, "0.5")
        ),
        [
            ("tea", EVE, 2, 1, 1, None, None),
            ("tea", DAY, 4, -0.25, -0.25, 2, -1.25),
            ("tea", "20240104", 1, 0.5, 0.5, None, None),
        ],
    ),
    "rolling_sentiment": (
        history(minute(-1, "1"), minute(58, None, 3), minute(59, "2")),
        [
            ("tea", MIDNIGHT - 60, 1, 1, 1, 1),
            ("tea", MIDNIGHT + 3480, 2, 4, 0.25, 0.25),
            ("tea", MIDNIGHT + 3540, 2, 4, 0.5, 0.5),
        ],
    ),
    "smoothed_sentiment": (
        history(minute(-15, "1"), minute(-5, None), minute(0, "0", 0), minute(30, "2")),
        [
            ("tea", MIDNIGHT - 900, 1, 1),
            ("tea", MIDNIGHT, 0, 0.5),
            ("tea", MIDNIGHT + 1800, 2, 1.625),
        ],
    ),
    "dense_hourly_series": (
        history(minute(-1, None, 2), minute(0, "1"), minute(120, "2", 0)),
        [
            ("tea", f"{EVE}23", 2, None, None),
            ("tea", f"{DAY}00", 1, 1, 0),
            ("tea", f"{DAY}01", 0, 1, 1),
            ("tea", f"{DAY}02", 0, 1, 2),
        ],
    ),
    "volume_spikes": (
        history(
            *make_volume_history("flat", 0, 10),
            *make_volume_history("quiet", 0, 9),
            *make_volume_history("on the limit", 6, 12),
            *make_volume_history("over", 6, 13),
            *make_volume_history("young", 0, 99)[1:],
        ),
        [("flat", f"{DAY}00", 10, 0, 0), ("over", f"{DAY}00", 13, 3, 3)],
    ),
    "hour_of_day_profile": (
        history(minute(-1, "1"), minute(1439, None, 2), minute(0, "-1")),
        [
            ("tea", 0, 1, 0.25, -1, -1),
            *(("tea", hour, 0, 0, None, None) for hour in range(1, 23)),
            ("tea", 23, 3, 0.75, 1 / 3, 1 / 3),
        ],
    ),
    "share_of_voice": (
        history(
            minute(-1, "0", 0, "a"),
            *(minute(0, "0", n, k) for n, k in zip((2, 2, 1), "abc")),
        ),
        [
            ("a", f"{EVE}23", 0, None, 1),
            ("a", f"{DAY}00", 2, 0.4, 1),
            ("b", f"{DAY}00", 2, 0.4, 1),
            ("c", f"{DAY}00", 1, 0.2, 3),
        ],
    ),
    "keyword_head_to_head": (
        history(*hours("tea", "1", "1", "0", "2"), *hours(COFFEE, "0", "1", "1", None)),
        [
            (f"{EVE}23", 1, "tea", False),
            (f"{DAY}00", 0, None, False),
            (f"{DAY}01", -1, COFFEE, True),
        ],
    ),
    "keyword_correlation": (
        history(
            *hours("tea", "0", "1", "2"),
            *hours("against", "1", "0", "-1"),
            *hours("brief", "1", "2", None),
            *hours("flat", "1", "1", "1"),
            *hours("loose", "0", "2", "1"),
        ),
        [("against", 3, -1), ("flat", 3, None), ("loose", 3, 0.5)],
    ),
    "track_activity": (
        tracks("tea", "tea", "rain", "new", "edge")
        | history(
            *hours("tea", "1", None),
            minute(-61, "1", 1, "rain"),
            minute(-60, "1", 1, "edge"),
            minute(0, None, 4, "old"),
        ),
        [
            ("edge", 1, "active", MIDNIGHT - 3600, "1.000", "1.000", 1),
            ("new", 1, "never_seen", None, None, None, None),
            ("old", 0, "retired", MIDNIGHT, None, None, 4),
            ("rain", 1, "silent", MIDNIGHT - 3660, "1.000", "1.000", 1),
            ("tea", 2, "active", MIDNIGHT, None, None, 1),
        ],
    ),
    "history_outages": (
        history(
            minute(-6, "0", 2),
            minute(-6, "0", 3, "rain"),
            minute(5, "0", 0),
            minute(15),
        ),
        [(MIDNIGHT - 300, MIDNIGHT + 240, 10, 5, 0)],
    ),
    "peak_minute_posts": (
        history(minute(-1), minute(1, "1", 5), minute(2, "2", 5))
        | archive(
            ("tea", "first peak", 1), (None, "unfiled", 1), ("tea", "second peak", 2)
        ),
        [
            ("tea", EVE, MIDNIGHT - 60, 1, "0.000", None, None),
            ("tea", DAY, MIDNIGHT + 60, 5, "1.000", 0, "first peak"),
        ],
    ),
    "sql_over_views": (
        history(minute(-1, "0", 2), minute(0, "0", 3))
        | archive(("tea", "a", 1), ("rain", "b", 1), (None, "c", 1))
        | {"keyword_current": [minute(0)]},
        [
            ("rain", DAY, 0, 1, False),
            ("tea", EVE, 2, 0, True),
            ("tea", DAY, 3, 1, True),
        ],
    ),
    # The sentence records here and below include intentionally malformed values.
    "message_sentences": (
        make_message_tables(
            message(
                1,
                None,
                sentences=[POSITIVE_PREDICTION | {"matrix": ["x", 0, 0, 1, 0]}, 7],
            ),
            message(
                2,
                0,
                keyword="x",
                sentences=[POSITIVE_PREDICTION | {"index": i} for i in (-1, "3")],
            ),
            message(
                3,
                0,
                keyword="y",
                sentences=[{"text": 5, "index": 0, "matrix": ["0.5"]}],
            ),
        ),
        [
            (0, "tea", "a", 3, 1),
            (0, "x", "a", -1, None),
            (0, "y", "5", 0, None),
            (1, "tea", None, None, None),
            (1, "x", "a", None, None),
        ],
    ),
    "message_score_audit": (
        make_message_tables(
            message(1, 0, 1.0000005, sentences=[POSITIVE_PREDICTION]),
            message(2, 0, 0.5, sentences=[POSITIVE_PREDICTION]),
            message(3, 0, 1.0, sentences=[POSITIVE_PREDICTION, 7]),
        ),
        [("bad_sentence", 1, 1, None, None), ("wrong_score", 0.5, 0.5, 1, 1)],
    ),
    "message_delay_report": (
        make_message_tables(
            *(
                message(1, *args)
                for args in ((59, 0, 2), (9, 0, -0.5), (0, 0, 30), (-1, 0, 4), (None,))
            )
        ),
        [(f"{DAY}00", 4, 2, 2, 30, 30)],
    ),
    "history_replay_audit": (
        history(minute(0), minute(1), minute(2, "0", 2), minute(3), minute(5))
        | make_message_tables(
            *(message(1, seconds) for seconds in (0, 1, 60, 180, 240, 300))
        ),
        [
            ("tea", MIDNIGHT + 60, 1, 2, "lost"),
            ("tea", MIDNIGHT + 120, 2, 1, "recounted"),
            ("tea", MIDNIGHT + 180, 1, None, "not_in_log"),
            ("tea", MIDNIGHT + 240, None, 1, "not_stored"),
            ("tea", MIDNIGHT + 300, 1, 1, "equal"),
        ],
    ),
    "extreme_posts": (
        make_message_tables(
            *(
                message(*row)
                for row in ((9, 0, 1), (10, -30, 1), (9, 5, 2), (3, 0, 0), (4, -61, -1))
            )
        ),
        [
            ("tea", EVE, "negative", 1, "4", -1, "post 4"),
            ("tea", DAY, "positive", 1, "10", 1, "post 10"),
            ("tea", DAY, "positive", 2, "9", 1, "post 9"),
        ],
    ),
    "class_distribution": (
        make_message_tables(
            message(1, -30, sentences=[{"index": 0}, {"index": 4}, 7, {"index": 9}]),
            message(2, 0, sentences=[{"index": 2}, {"index": 3}]),
            message(3, -61),
        ),
        [("tea", EVE, 1, 0, 0, 0, 0, 0, 0), ("tea", DAY, 2, 1, 0, 1, 1, 1, 1)],
    ),
    "hashtag_sentiment": (
        make_message_tables(
            message(1, 0, 1, tags=["B", "b", None, "c"]),
            message(1, 1, 0, tags=["b", "a"]),
            message(2, 0, None, tags=["z"]),
        ),
        [("tea", 1, "b", 2, 0.5), ("tea", 2, "a", 1, 0), ("tea", 3, "c", 1, 1)],
    ),
    "telling_words": (
        make_message_tables(
            *(message(key, 0, 1, text="Nice nice fine tea") for key in range(5)),
            *(message(key, 0, -1, text="sour tea") for key in range(5)),
            *(message(key, 0, 2, text="rare") for key in range(4)),
        ),
        [
            ("tea", "negative", 1, "sour", 5, -1),
            ("tea", "positive", 1, "fine", 5, 1),
            ("tea", "positive", 2, "nice", 5, 1),
        ],
    ),
    "keyword_overlap": (
        make_message_tables(
            *(message(key, 0) for key in (1, 1, 2, "x")),
            *(message(key, 0, keyword="rain") for key in ("01", 3, 4, "x")),
        ),
        [("rain", "tea", 1, 3, 2, 0.25)],
    ),
    "model_agreement": (
        make_message_tables(
            *(
                message(1, 0, sentences=[{"text": text, "index": index}, 7])
                for text, index in (
                    ("good", 3),
                    ("good", 4),
                    ("awful awful", 0),
                    ("tea", 0),
                )
            )
        ),
        [("tea", 4, 0.5, 0.25, 1 / 3)],
    ),
    "post_filter_funnel": (
        tracks("tea", "rain")
        | {
            "posts": [
                post(1, "Tea", lang="EN"),
                post(2, "tea", lang=None, is_retweet=True),
                post(3, "tea", lang="de", is_retweet=True),
                post(4, "#tea", lang="en-gb"),
                post(5, "teapot"),
            ]
        },
        [("rain", 0, 0, 0, 0, 0), ("tea", 4, 1, 1, 1, 1)],
    ),
    "author_balanced_sentiment": (
        tracks("tea")
        | {"posts": [*[post(1, "good tea")] * 3, post(2, "awful tea", author_id=2)]},
        [("tea", 4, 2, 0.75, 0.075, -0.35)],
    ),
    "archive_rescore": (
        archive(
            ("tea", "good", 1),
            ("tea", "Good. Awful!", 1),
            ("tea", "#", 1),
            (None, "bad", 1),
        ),
        [("tea", DAY, MIDNIGHT + 60, "0.075", "0.213", 2)],
    ),
    "archive_track_backfill": (
        tracks("tea", COFFEE)
        | archive(
            ("tea", "tea", 1), (None, "Tea and brew, cold coffee", 1), ("tea", None, 1)
        ),
        [(COFFEE, DAY, 1, 0, 1), ("tea", DAY, 2, 1, 1)],
    ),
    "lexicon_evaluation": (
        {
            "rated_sentences": [
                {"text": text, "rating": rating, "subset": "test"}
                for text, rating in (
                    ("go#od", 3),
                    ("", 3),
                    ("good", 4),
                    (None, 1),
                    ("bad", 7),
                )
            ]
        },
        [
            expected_confusion_row(rating, predicted)
            for rating in range(5)
            for predicted in range(5)
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(spark, tmp_path, name):
    input_tables, expected = EXAMPLES[name]
    result_df = discover_jobs()[name](spark, write_tables(tmp_path, input_tables)).drop(
        "shard", "shard_offset"
    )
    assert collect_sorted_rows(result_df) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]
