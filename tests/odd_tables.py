"""Small input tables with a high proportion of edge-case rows.

All data is synthetic, and the malformed messages are intentionally corrupted.
"""

from __future__ import annotations

import math
from datetime import timedelta
from decimal import Decimal
from random import Random

from moodtide.functions import clock
from moodtide.plans.inputs import COFFEE, TEA
from tests.builders import MIDNIGHT, at, message, minute, post, raw_message

# Centers timestamps in the live tables on the start of a leap day.
LIVE_OFFSET_SECONDS = clock.epoch_seconds("2024-02-29 00:00:00") - MIDNIGHT

TRACKS = [
    TEA,
    TEA,
    "Tea",
    COFFEE,
    "",
    ",",
    " green tea ,tea",
    "#café",
    "wi-fi,",
    "nobody",
]
KEYWORDS = [TEA, TEA, TEA, COFFEE, COFFEE, "Tea", "tea ", "", 'say "hi", \\ [川]']
WORDS = (
    "tea Tea #tea teapot green coffee cold brew café CAFÉ wi-fi great good open bad awful @good "
    "a@bad.example # . ! ?! ... \n   川 🙂 #x#y _ 9"
).split(" ")
TAGS = ["tea", "Tea", "a", "b", "c", "É", "é", "", None]
SCORES = [-2, -1.0005, -0.5, -0.2, -0.1995, -0.3, 0, 0.0005, 0.5005, 1, 2, 1 / 3]
EDGE_CASE_SCORES = [None, math.nan, "NaN", "high", "0.5", 2.001, -7, [1]]
EDGE_CASE_KEYS = [None, "", "007", "-1", "1 ", "1\n", "٣", "x", 2**63 - 1, 2**63]
MALFORMED_MESSAGE_VALUES = [
    None,
    "",
    "null",
    "17",
    "[]",
    '[{"keyword":"a"}]',
    '{"keyword":"a"',
    "{}",
    "ping",
]
MATRICES = [
    [0.1, 0.4, 0.0, 0.4, 0.1],
    [0.7, 0.1, 0.1, 0.1, 0.0],
    [0.0, 0.0, 0.0, 0.0, 1.0],
]
PREDICTION_DELAYS = [-1, 0, 5, 600, 600.001]
INVALID_MATRICES = [
    None,
    [],
    [0.5, 0.5],
    [0.2] * 6,
    [None, *[0.25] * 4],
    [-0.1, *[0.25] * 4],
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    posts = _generate_posts(rng)
    history = _generate_history(rng)
    return {
        "posts": posts,
        "tracks": [
            {"track_id": track_id, "keyword": keyword}
            for track_id, keyword in enumerate(TRACKS)
        ],
        "messages": _generate_messages(rng),
        "post_predictions": _generate_predictions(rng, posts),
        "keyword_history": history,
        "keyword_current": [
            minute(0, _random_mean(rng), n, k) for n, k in enumerate(KEYWORDS[4:])
        ],
        "post_archive": _generate_archive(rng, history),
        "deletion_notices": [
            {"post_id": n, "ts": at(LIVE_OFFSET_SECONDS)}
            for n in (1, 1, 2, 3, 5, 8, 10**6)
        ],
        "rated_sentences": _generate_ratings(rng),
    }


def _sample_with_edge_cases(
    rng: Random, typical_values: list, edge_cases: list
) -> object:
    return rng.choice(edge_cases if rng.random() < 0.12 else typical_values)


def _random_text(rng: Random) -> str | None:
    words = rng.choices(WORDS, k=rng.randint(1, 12))
    return _sample_with_edge_cases(
        rng, [" ".join(words)], [None, "", "#", " . ", "@bad", "tea good " * 400]
    )


def _random_mean(rng: Random) -> str | None:
    return _sample_with_edge_cases(
        rng, [str(Decimal(rng.randint(-2000, 2000)) / 1000), "0.5"], [None]
    )


def _generate_posts(rng: Random) -> list[dict]:
    rows = [
        post(
            _sample_with_edge_cases(rng, [2**60 + rng.randrange(250)], [7]),
            _random_text(rng),
            LIVE_OFFSET_SECONDS + rng.randint(-7200, 7200) * rng.choice([1, 0.5]),
            lang=_sample_with_edge_cases(
                rng, ["en"], ["EN", "en ", "en-gb", "de", None]
            ),
            is_retweet=_sample_with_edge_cases(rng, [False], [True, None]),
            hashtags=_sample_with_edge_cases(
                rng, [rng.choices(TAGS, k=rng.randint(0, 2))], [None]
            ),
            author_id=rng.choice([1, 1, 2, 3, 4]),
        )
        for _ in range(300)
    ]
    return rows + rng.sample(rows, 30)


def _generate_messages(rng: Random) -> list[dict]:
    def generate_sentence() -> dict:
        index = _sample_with_edge_cases(rng, [0, 1, 2, 3, 4], [None, -1, 5])
        text = _random_text(rng)
        matrix = _sample_with_edge_cases(rng, MATRICES, INVALID_MATRICES)
        return {"text": text, "index": index, "matrix": matrix}

    rows = [
        message(
            _sample_with_edge_cases(rng, [rng.randrange(150)], EDGE_CASE_KEYS),
            _sample_with_edge_cases(
                rng,
                [LIVE_OFFSET_SECONDS + 15 * rng.randint(-120, 120)],
                [None, LIVE_OFFSET_SECONDS - 0.000001],
            ),
            _sample_with_edge_cases(rng, SCORES, EDGE_CASE_SCORES),
            delay=_sample_with_edge_cases(
                rng, [0, 1.5, 30], [-90, 120, 135, 179.999, 180, 4000]
            ),
            keyword=_sample_with_edge_cases(rng, KEYWORDS, [None]),
            text=_random_text(rng),
            weighted=_sample_with_edge_cases(rng, SCORES, EDGE_CASE_SCORES),
            tags=_sample_with_edge_cases(rng, [rng.choices(TAGS, k=3)], [None]),
            sentences=_sample_with_edge_cases(
                rng, [[generate_sentence(), generate_sentence()]], [None, [], [None]]
            ),
        )
        for _ in range(700)
    ]
    return rows + [
        raw_message(1, value, LIVE_OFFSET_SECONDS) for value in MALFORMED_MESSAGE_VALUES
    ]


def _generate_predictions(rng: Random, posts: list[dict]) -> list[dict]:
    def sample_matrix() -> list | None:
        return _sample_with_edge_cases(
            rng, MATRICES, [*INVALID_MATRICES, [math.nan, *[0.25] * 4]]
        )

    rows = [
        {
            "post_id": scored_post["id"],
            "scored_at": scored_post["ts"]
            + timedelta(seconds=rng.choice(PREDICTION_DELAYS)),
            "matrices": _sample_with_edge_cases(
                rng, [[sample_matrix()], [sample_matrix(), sample_matrix()]], [None, []]
            ),
        }
        for scored_post in rng.sample(posts, 150)
    ]
    return rows + rows[:10]


def _generate_history(rng: Random) -> list[dict]:
    end_minute = LIVE_OFFSET_SECONDS // clock.MINUTE + 10
    minute_offsets = [
        *range(end_minute - 30, end_minute),
        *range(end_minute - 6 * 1440, end_minute - 30, 20),
    ]
    return [
        minute(
            offset,
            _random_mean(rng),
            _sample_with_edge_cases(rng, [1, 2], [0, 0, 90]),
            keyword,
        )
        for keyword in sorted(set(KEYWORDS))
        for offset in rng.sample(
            minute_offsets, 250 if keyword in (TEA, COFFEE) else 25
        )
    ]


def _generate_archive(rng: Random, history: list[dict]) -> list[dict]:
    history_by_post_key = {
        (row["day"], rng.randrange(40)): row for row in rng.sample(history, 400)
    }
    return [
        {
            "day": day,
            "timestamp": f"{at(row['timestamp'], 0):%Y-%m-%d %H:%M:%S}",
            "id": post_id,
            "keyword": _sample_with_edge_cases(rng, [row["keyword"]], [None]),
            "text": _random_text(rng),
        }
        for (day, post_id), row in history_by_post_key.items()
    ]


def _generate_ratings(rng: Random) -> list[dict]:
    return [
        {
            "sentence_id": sentence_id,
            "text": _random_text(rng),
            "rating": _sample_with_edge_cases(rng, [0, 1, 2, 3], [None, -1, 9]),
            "subset": rng.choice(["train", "train", "test"]),
        }
        for sentence_id in range(200)
    ]
