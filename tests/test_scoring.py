from __future__ import annotations

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.models.base import with_matrices
from moodtide.models.custom import PythonModel
from moodtide.models.lexicon import MAX_INLINE_WORDS, Lexicon, LexiconModel
from moodtide.operators import messages, scoring
from moodtide.operators.posts import filter_eligible_posts
from moodtide.operators.tracks import track_table
from moodtide.plans.posts.scores import custom_model_scoring, sentence_scores
from moodtide.sources.datasets import read_table
from tests.builders import (
    MATRICES,
    MODEL_TABLES,
    lexicon_model,
    post,
    collect_sorted_rows,
    table,
    write_tables,
)
from tests.comparison import assert_same_table, run_reference_sql

WORKED_EXAMPLES = [
    ("#Tea is good.", "ok", 0.5, 0.7),
    ("Tea is good. Service is awful.", "ok", -0.35, -0.275),
    ("Tea today.", "ok", 0.0, 0.25),
    ("@good tea today.", "ok", 0.5, 0.7),
    ("great great good", "ok", 1.4, 1.48),
    ("#", "no_sentences", None, None),
]


def create_posts_df(spark, *texts):
    return table(
        spark, "posts", [post(post_id, text) for post_id, text in enumerate(texts)]
    )


@pytest.mark.parametrize("max_inline_words", [MAX_INLINE_WORDS, 0])
def test_scores_match_worked_examples(spark, max_inline_words):
    posts = create_posts_df(spark, *(example[0] for example in WORKED_EXAMPLES))
    scored = scoring.score_texts(posts, lexicon_model(spark, max_inline_words))
    assert collect_sorted_rows(
        scored, "text", "status", "sentiment", "weighted"
    ) == sorted(WORKED_EXAMPLES)


def test_stripping_mentions_changes_the_score(spark):
    posts = create_posts_df(spark, "@good tea today.")
    scored = scoring.score_texts(posts, lexicon_model(spark), strip_mentions=True)
    assert collect_sorted_rows(scored, "text", "sentiment", "weighted") == [
        ("@good tea today.", 0.0, 0.25)
    ]


def test_non_inlined_lexicon_matches_reference_sql(spark, odd_dir):
    posts = filter_eligible_posts(read_table(spark, odd_dir, "posts"))
    sentences = scoring.score_sentences(posts, lexicon_model(spark, max_inline_words=0))
    assert_same_table(sentences, run_reference_sql(sentence_scores, odd_dir))


def test_class_probabilities_must_cover_every_total(spark):
    incomplete_df = table(
        spark, "class_probabilities", MODEL_TABLES["class_probabilities"][1:]
    )
    with pytest.raises(ValueError, match="each total"):
        LexiconModel(Lexicon(table(spark, "lexicon", [])), incomplete_df)


def test_model_failures_are_isolated_per_post(spark):
    def load_model():
        predictions = {"Fine.": [0, 0, 0, 1, 0], "Short.": [1.0], "Words.": ["a"] * 5}
        return lambda sentence: predictions[sentence]

    posts = create_posts_df(
        spark, "Fine.", "Fine. Unknown.", "Short.", "Words.", "", "Fine. Fine."
    )
    scored = scoring.score_texts(posts, PythonModel(load_model))
    assert collect_sorted_rows(scored, "id", "status", "sentiment", "error") == [
        (0, "ok", 1.0, None),
        (1, "failed", None, "KeyError: 'Unknown.'"),
        (2, "malformed", None, None),
        (3, "failed", None, "ValueError: could not convert string to float: 'a'"),
        (4, "no_sentences", None, None),
        (5, "ok", 1.0, None),
    ]


def test_encoded_message_contains_original_text_and_cleaned_sentences(spark):
    posts = table(spark, "posts", [post(2**60 + 1, '#Tea is "good".\nAwful')])
    scored = scoring.score_posts(
        posts, track_table(spark, ["x,tea"]), lexicon_model(spark)
    )
    (encoded,) = messages.encode(scored).collect()
    assert encoded.key == str(2**60 + 1)
    assert json.loads(encoded.value) == {
        "id": 2**60 + 1,
        "keyword": "x,tea",
        "text": '#Tea is "good".\nAwful',
        "tags": ["Tea"],
        "sentiment": -0.35,
        "weighted": -0.275,
        "sentences": [
            {"text": 'Tea is "good".', "index": 3, "matrix": MATRICES[1]},
            {"text": "Awful", "index": 0, "matrix": MATRICES[-2]},
        ],
    }


def test_encode_decode_round_trip(spark, odd_dir):
    posts, tracks = (read_table(spark, odd_dir, name) for name in ("posts", "tracks"))
    scored = scoring.score_posts(posts, tracks, lexicon_model(spark))
    fields = schemas.SCORED_POST.names
    decoded = messages.decode(messages.encode(scored), *fields)
    assert (
        collect_sorted_rows(decoded, *fields)
        == collect_sorted_rows(scored, *fields)
        != []
    )


def test_scores_matched_posts_once_and_skips_unmatched_posts(spark):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("array<array<double>>")
    def mock_predict(sentences):
        call_count.add(1)
        return [[0.0, 0.0, 1.0, 0.0, 0.0]] * len(sentences)

    model = SimpleNamespace(
        predict=lambda df: with_matrices(df, mock_predict("sentence_texts"))
    )
    posts = table(spark, "posts", [post(1, "a b c d e"), post(2, "untracked")])
    scored = scoring.filter_succeeded(
        scoring.score_posts(posts, track_table(spark, "abcde"), model)
    )
    assert sorted(row.keyword for row in scored.collect()) == list("abcde")
    assert call_count.value == 1


def test_example_model_supports_large_lexicon(spark, tmp_path):
    lexicon = [{"word": f"w{i}", "weight": 2} for i in range(20_000)]
    input_dir = write_tables(
        tmp_path, {"lexicon": lexicon, "posts": [post(1, "w0 w19999 w19999")]}
    )
    assert collect_sorted_rows(custom_model_scoring(spark, input_dir)) == [
        (1, "ok", 1.0, 0.75)
    ]
