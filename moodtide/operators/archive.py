"""Reprocess archived texts after the model or the tracks have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions import clock
from moodtide.functions.means import rounded_mean
from moodtide.functions.scores import SCORES
from moodtide.models.base import SentenceModel
from moodtide.operators.scoring import score_texts, filter_succeeded
from moodtide.operators.tracks import match_tracks


def rescore(archive: DataFrame, model: SentenceModel) -> DataFrame:
    """Rescore archived texts and aggregate them into history rows by stored keyword and minute."""
    return (
        filter_succeeded(score_texts(archive.dropna(subset=["keyword", "text"]), model))
        .groupBy("keyword", "day", "timestamp")
        .agg(
            *(rounded_mean(score).alias(score) for score in SCORES),
            F.count("*").cast("int").alias("count"),
        )
        .withColumn("timestamp", clock.parse_datetime("timestamp"))
    )


def search_tracks(archive: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count the matching archived texts per track and day.

    The archive stores each post under a single keyword. `stored` counts matches archived under the
    track's own keyword, and `recovered` counts the rest.
    """
    texts = archive.select("day", "text", F.col("keyword").alias("stored_under"))
    is_stored = F.col("stored_under").eqNullSafe(F.col("keyword"))
    return (
        match_tracks(texts, tracks)
        .groupBy("keyword", "day")
        .agg(
            F.count("*").alias("matched"),
            F.count_if(is_stored).alias("stored"),
            F.count_if(~is_stored).alias("recovered"),
        )
    )
