"""Explain a keyword's scores with the posts, sentences, tags and words behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.functions import clock
from moodtide.functions.means import to_exact_score
from moodtide.functions.scores import CLASS_NAMES, CLASSES, NEUTRAL
from moodtide.functions.text import distinct_tokens, normalize_tags
from moodtide.operators.messages import (
    message_day,
    decode_valid_messages,
    decode_with_valid_sentiment,
)
from moodtide.operators.relational import first_per_key, skew_join, top_per_group
from moodtide.session import materialize


def get_peak_minute_posts(history: DataFrame, archive: DataFrame) -> DataFrame:
    """Each keyword's busiest minute of every day, with the texts archived for it, if any."""
    peaks = first_per_key(history, ["keyword", "day"], [F.desc("count"), "timestamp"])
    peaks = materialize(
        peaks.select("keyword", "day", "timestamp", "count", "sentiment"), "peaks"
    )
    posts = archive.select(
        "keyword", clock.parse_datetime("timestamp").alias("timestamp"), "id", "text"
    )
    # Only the preserved side of an outer join can be split, and the hot side is that of the posts.
    # So the peaks without posts are added separately.
    minute = ["keyword", "timestamp"]
    explained = skew_join(posts, peaks, minute).select(*peaks.columns, "id", "text")
    unexplained = peaks.join(explained.select(*minute).distinct(), minute, "left_anti")
    return explained.unionByName(unexplained, allowMissingColumns=True)


def get_most_extreme_posts(messages: DataFrame, limit: int = 5) -> DataFrame:
    """Each keyword's most positive and most negative posts of every day. Resends are ignored."""
    keyed = decode_with_valid_sentiment(messages.filter(F.isnotnull("key")), "text")
    posts = first_per_key(keyed, ["keyword", "key"], schemas.ARRIVAL.names)
    ranked = _top_per_polarity(
        posts.withColumn("day", message_day()), ["keyword", "day"], "key", limit
    )
    return ranked.select("keyword", "day", "side", "rank", "key", "sentiment", "text")


def telling_words(
    messages: DataFrame, limit: int = 10, min_messages: int = 5
) -> DataFrame:
    """The words whose messages have the highest and the lowest mean sentiment, per keyword."""
    words = (
        decode_with_valid_sentiment(messages, "text")
        .withColumn("sentiment", to_exact_score("sentiment"))
        .select(
            "keyword", "sentiment", F.explode(distinct_tokens("text")).alias("word")
        )
        .groupBy("keyword", "word")
        .agg(
            F.count("*").alias("messages"),
            (F.sum("sentiment") / F.count("*")).alias("sentiment"),
        )
        .filter(F.col("messages") >= min_messages)
    )
    return _top_per_polarity(words, ["keyword"], "word", limit).select(
        "keyword", "side", "rank", "word", "messages", F.col("sentiment").cast("double")
    )


def _top_per_polarity(
    rows: DataFrame, group: list[str], tie_break: str, limit: int
) -> DataFrame:
    """The rows furthest above and furthest below a `sentiment` of 0."""
    sentiment = F.col("sentiment")
    side = F.when(sentiment > 0, "positive").otherwise("negative")
    sided = rows.filter(sentiment != 0).withColumn("side", side)
    return top_per_group(
        sided, [*group, "side"], [F.abs(sentiment).desc(), tie_break], limit
    )


def get_top_tags(messages: DataFrame, limit: int = 10) -> DataFrame:
    """Each keyword's most used tags, with the mean sentiment of the messages that carry them."""
    tags = (
        decode_with_valid_sentiment(messages, "tags")
        .select("keyword", "sentiment", F.explode(normalize_tags("tags")).alias("tag"))
        .groupBy("keyword", "tag")
        .agg(F.count("*").alias("messages"), F.avg("sentiment").alias("sentiment"))
    )
    ranked = top_per_group(tags, ["keyword"], [F.desc("messages"), "tag"], limit)
    return ranked.select("keyword", "rank", "tag", "messages", "sentiment")


def count_sentence_classes(messages: DataFrame) -> DataFrame:
    """Per keyword and day: its sentences by class, and the messages that mix praise and blame."""

    def sentences_of(index: int) -> Column:
        return F.size("classes") - F.size(F.array_remove("classes", index))

    def has_any(classes: range) -> Column:
        return F.arrays_overlap("classes", F.lit(list(classes)))

    is_mixed = has_any(CLASSES[:NEUTRAL]) & has_any(CLASSES[NEUTRAL + 1 :])
    return (
        decode_valid_messages(messages, "sentences")
        .withColumn("classes", F.coalesce("sentences.index", F.array()))
        .groupBy("keyword", message_day().alias("day"))
        .agg(
            F.count("*").alias("messages"),
            *(
                F.sum(sentences_of(index)).alias(name)
                for index, name in enumerate(CLASS_NAMES)
            ),
            F.count_if(is_mixed).alias("mixed"),
        )
    )
