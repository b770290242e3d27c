"""Match texts against tracks.

A track is a `keyword` string of comma-separated phrases. A text matches if it contains every token
of any one phrase, ignoring order and case. The full string identifies the track's time series.

An inverted index avoids a cross join of texts and tracks. Each phrase is indexed by its *anchor*,
the token used by the fewest tracks, and is only compared with texts that contain that token.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.functions.text import digest, distinct_tokens, tokens
from moodtide.operators.relational import (
    first_per_key,
    skew_join,
    with_column_no_pushdown,
)
from moodtide.session import materialize

# The index is about 20 times the size of the track strings it is built from.
MAX_BROADCAST_TRACK_BYTES = 4 * 2**20

_SHARD_BYTES = 2**20
_MAX_INLINE_ANCHORS = 20_000
# Below this length, deduplicating tokens costs more than the repeated lookups.
_LONG_TEXT_TOKENS = 200


def track_table(spark: SparkSession, keywords: Iterable[str]) -> DataFrame:
    """Create a tracks DataFrame from keyword strings."""
    return spark.createDataFrame(list(enumerate(keywords)), schemas.TRACK)


@dataclass(frozen=True)
class TrackIndex:
    """Inverted index of parsed tracks by anchor token.

    If `is_small`, the index is broadcast, so the input is not shuffled and may be a streaming
    DataFrame. Otherwise lookups fall back to shuffle joins.
    """

    parsed: DataFrame
    anchors: DataFrame
    is_small: bool

    @classmethod
    def of(
        cls, tracks: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_TRACK_BYTES
    ) -> TrackIndex:
        track_bytes = tracks.agg(F.sum(F.octet_length("keyword"))).first()[0] or 0
        parsed = _parse(tracks, shards=track_bytes // _SHARD_BYTES + 1)
        return cls(parsed, _select_anchors(parsed), track_bytes <= max_broadcast_bytes)

    def saved(self) -> TrackIndex:
        """Materialize the index in shared storage for reuse across streaming micro-batches."""
        parsed = materialize(self.parsed, "tracks")
        return TrackIndex(
            parsed, materialize(_select_anchors(parsed), "anchors"), self.is_small
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Prefilter to rows that might match, without fan-out, for expensive steps before `match`."""
        return _tokenize(df).filter(self._has_anchor)

    def match(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and track that its `text` matches.

        Adds the track's `keyword` and its first matching `phrase`.
        """
        tokenized = df if "_tokens" in df.columns else _tokenize(df)
        if self.is_small:
            matches = _match_with_broadcast(tokenized, self.anchors).join(
                F.broadcast(self.parsed), "_track"
            )
        else:
            matches = skew_join(
                _match_with_shuffle(tokenized, self.anchors), self.parsed, ["_track"]
            )

        # A text that matches several phrases of one track produces a row for each. Keeping only the
        # first matching phrase deduplicates them without a shuffle.
        earlier_phrases = F.slice("_phrases", 1, F.col("_position"))
        is_duplicate = F.exists(
            earlier_phrases, lambda phrase: F.forall(phrase["tokens"], _contains_token)
        )
        first_phrase = F.when(
            ~is_duplicate, F.array(F.get("_phrases", F.col("_position"))["text"])
        )
        input_columns = (name for name in df.columns if name != "_tokens")
        return matches.select(
            *input_columns, "keyword", F.explode(first_phrase).alias("phrase")
        )

    @cached_property
    def _has_anchor(self) -> Column:
        anchors = [
            word
            for (word,) in self.anchors.select("_anchor").take(_MAX_INLINE_ANCHORS + 1)
        ]
        if len(anchors) > _MAX_INLINE_ANCHORS:
            # With this many phrases nearly every text contains an anchor, so skip the prefilter.
            return F.lit(True)
        return F.exists("_tokens", lambda token: token.isin(sorted(set(anchors))))


def match_tracks(
    df: DataFrame,
    tracks: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_TRACK_BYTES,
) -> DataFrame:
    """Run `TrackIndex.match`, broadcasting if the track strings fit in `max_broadcast_bytes`."""
    return TrackIndex.of(tracks, max_broadcast_bytes).match(df)


def _tokenize(df: DataFrame) -> DataFrame:
    tokenized = with_column_no_pushdown(
        df.filter(F.isnotnull("text")), "_tokens", tokens("text")
    )
    is_long = F.size("_tokens") > _LONG_TEXT_TOKENS
    lookup_tokens = F.when(is_long, F.array_distinct("_tokens")).otherwise(
        F.col("_tokens")
    )
    return tokenized.withColumn("_tokens", lookup_tokens)


def _parse(tracks: DataFrame, shards: int) -> DataFrame:
    """Parse each distinct keyword into an array of phrases, dropping phrases without tokens."""
    phrases = F.transform(
        F.split("keyword", ","),
        lambda text: F.struct(
            F.trim(text).alias("text"), distinct_tokens(text).alias("tokens")
        ),
    )
    keywords = (
        tracks.filter(F.isnotnull("keyword"))
        .select("keyword", F.pmod(F.xxhash64("keyword"), F.lit(shards)).alias("_shard"))
        .repartition("_shard")
        .distinct()
    )
    track = F.struct(
        digest("keyword").alias("_track"),
        F.filter(phrases, lambda phrase: F.size(phrase["tokens"]) > 0).alias(
            "_phrases"
        ),
    )
    return with_column_no_pushdown(keywords, "track", track).select(
        "keyword", "_shard", "track.*"
    )


def _select_anchors(parsed: DataFrame) -> DataFrame:
    """Return one row per phrase, with its `_anchor` and its remaining tokens in `_others`.

    The choice of anchor does not affect the matches, so token frequency is computed per shard.
    Ties go to the longest token, which is the least likely to be a common word.
    """
    token_window = Window.partitionBy("_shard", "_anchor")
    token_counts = (
        parsed.select(
            "_shard", "_track", F.posexplode("_phrases").alias("_position", "phrase")
        )
        .withColumn("_anchor", F.explode("phrase.tokens"))
        .withColumn("tracks", F.dense_rank().over(token_window.orderBy("_track")))
        .withColumn("tracks", F.max("tracks").over(token_window))
    )
    rarity_order = ["tracks", F.length("_anchor").desc(), "_anchor"]
    other_tokens = F.array_remove("phrase.tokens", F.col("_anchor")).alias("_others")
    anchors = first_per_key(
        token_counts, ["_shard", "_track", "_position"], rarity_order
    )
    return anchors.select("_track", "_position", "_anchor", other_tokens)


def _contains_token(token: Column) -> Column:
    return F.array_contains("_tokens", token)


def _contains_all_tokens(required: Column) -> Column:
    """Check for all `required` tokens without a lambda, which would disable codegen for the join."""
    return (F.size(required) == 0) | (
        F.size(F.array_intersect("_tokens", required)) == F.size(required)
    )


def _match_with_broadcast(tokenized: DataFrame, anchors: DataFrame) -> DataFrame:
    is_first_occurrence = (
        F.array_position("_tokens", F.col("_anchor")) == F.col("_place") + 1
    )
    return (
        tokenized.select("*", F.posexplode("_tokens").alias("_place", "_token"))
        .join(F.broadcast(anchors), F.col("_token") == F.col("_anchor"))
        .filter(F.when(is_first_occurrence, _contains_all_tokens(F.col("_others"))))
    )


def _match_with_shuffle(tokenized: DataFrame, anchors: DataFrame) -> DataFrame:
    """Match using a text digest as the join key, so long texts are not shuffled once per token."""
    keyed = with_column_no_pushdown(tokenized, "_digest", digest("text"))
    texts = keyed.select("_digest", "_tokens").distinct()
    text_tokens = texts.select(
        "_digest", F.explode(F.array_distinct("_tokens")).alias("_anchor")
    )
    candidates = skew_join(text_tokens, anchors, ["_anchor"])
    return skew_join(keyed, candidates, ["_digest"]).filter(
        _contains_all_tokens(F.col("_others"))
    )
