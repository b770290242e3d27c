"""Score posts: split them into sentences, run model inference, and aggregate the predictions.

A post's sentences are kept in array columns, so scoring needs no extra `groupBy`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.functions.columns import ColumnOrName
from moodtide.functions.scores import (
    SCORE_PLACES,
    SCORES,
    is_matrix,
    post_sentiment,
    post_weighted_sentiment,
    predicted_class,
    probability_columns,
)
from moodtide.functions.text import clean, hashtags, sentences
from moodtide.models.base import SentenceModel
from moodtide.operators.posts import filter_eligible_posts
from moodtide.operators.relational import with_column_no_pushdown
from moodtide.operators.tracks import TrackIndex

OK = "ok"
# Input columns required by `score_posts`.
POST_COLUMNS = ("id", "text", "lang", "is_retweet", "hashtags", "ts")


def predict_sentences(
    df: DataFrame,
    model: SentenceModel,
    strip_mentions: bool = False,
    text: ColumnOrName = "text",
) -> DataFrame:
    """Add `sentence_texts`, the model's `matrices` for them, and `error` if inference failed."""
    return model.predict(
        df.withColumn("sentence_texts", sentences(clean(text, strip_mentions)))
    )


def score_matrices(df: DataFrame) -> DataFrame:
    """Validate the `matrices` column and add `status`, the sentences' `classes` and both scores.

    `status` is `failed` (no prediction), `no_sentences`, `malformed` or `ok`. Only `ok` has scores.
    """
    status = (
        F.when(F.isnull("matrices"), "failed")
        .when(F.size("matrices") == 0, "no_sentences")
        .when(~F.forall("matrices", is_matrix), "malformed")
        .otherwise(OK)
    )
    results = {
        "classes": F.transform("matrices", predicted_class),
        "sentiment": F.round(post_sentiment("matrices"), SCORE_PLACES),
        "weighted": F.round(post_weighted_sentiment("matrices"), SCORE_PLACES),
    }
    return with_column_no_pushdown(df, "status", status).withColumns(
        {name: F.when(F.col("status") == OK, value) for name, value in results.items()}
    )


def score_texts(
    df: DataFrame,
    model: SentenceModel,
    strip_mentions: bool = False,
    text: ColumnOrName = "text",
) -> DataFrame:
    """Score the text of every row. Failures are reported only in that row's `status` and `error`."""
    return score_matrices(predict_sentences(df, model, strip_mentions, text))


def score_posts(
    posts: DataFrame,
    tracks: DataFrame | TrackIndex,
    model: SentenceModel,
    strip_mentions: bool = False,
) -> DataFrame:
    """Return one scored row per eligible post and matching track, with the original text.

    The columns are those of `schemas.SCORED_POST`, then `ts`, `status` and `error`. A post is
    scored once, however many tracks it matches.
    """
    index = tracks if isinstance(tracks, TrackIndex) else TrackIndex.of(tracks)
    sentence_structs = F.arrays_zip("sentence_texts", "classes", "matrices")
    scored = score_texts(
        index.candidates(filter_eligible_posts(posts)), model, strip_mentions
    ).withColumns(
        {
            "tags": hashtags("hashtags", "text"),
            "sentences": sentence_structs.cast(
                schemas.SCORED_POST["sentences"].dataType
            ),
        }
    )
    return index.match(scored).select(
        *schemas.SCORED_POST.names, "ts", "status", "error"
    )


def filter_succeeded(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("status") == OK)


def filter_unscored(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("status") != OK)


def score_sentences(posts: DataFrame, model: SentenceModel) -> DataFrame:
    """Return one row per sentence, with its predicted class and the five class probabilities."""
    pairs = F.arrays_zip("sentence_texts", "matrices")
    return (
        predict_sentences(posts, model)
        .select("id", F.posexplode(pairs).alias("position", "sentence"))
        .select(
            "id",
            "position",
            F.col("sentence.sentence_texts").alias("text"),
            predicted_class("sentence.matrices").alias("index"),
            *probability_columns("sentence.matrices"),
        )
    )


def compare_mention_stripping(posts: DataFrame, model: SentenceModel) -> DataFrame:
    """Score each post with and without its mentions.

    Only posts that contain an `@` are scored a second time.
    """
    has_mention = F.col("text").contains("@")
    stripped = score_texts(
        posts, model, True, F.when(has_mention, F.col("text"))
    ).select(
        "id", "text", *(F.col(score).alias(f"stripped_{score}") for score in SCORES)
    )
    return score_texts(stripped, model).select(
        "id",
        *SCORES,
        *(
            F.when(has_mention, F.col(f"stripped_{score}"))
            .otherwise(F.col(score))
            .alias(f"stripped_{score}")
            for score in SCORES
        ),
    )
