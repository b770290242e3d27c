"""Encode scored posts as messages, and decode and validate those messages.

Callers specify the fields they need, and the rest of the JSON value is skipped unparsed. All
transforms here are stateless, so they also work on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from moodtide import schemas
from moodtide.functions import clock
from moodtide.functions.scores import SCORES, is_valid_class, is_valid_score
from moodtide.operators.json_objects import with_json_object

# Parse entries as variants, because one entry of the wrong type would null out a whole typed array.
_RAW_TYPES = {"sentences": ArrayType(VariantType())}
# Maps each field derived by `decode` to its source field in the JSON value.
_SOURCES = {"sentence_count": "sentences"}


def encode(scored_posts: DataFrame) -> DataFrame:
    """Encode each scored post as a message: its id as `key`, the post as JSON `value`, and `ts`."""
    value = F.to_json(
        F.struct(*schemas.SCORED_POST.names), {"ignoreNullFields": "false"}
    )
    return scored_posts.select(
        F.col("id").cast("string").alias("key"), value.alias("value"), "ts"
    )


def decode(messages: DataFrame, *fields: str) -> DataFrame:
    """Add the requested fields of the JSON value and an `is_object` flag, keeping every message.

    `sentence_count` is the length of `sentences`, at a fraction of the cost of decoding them.
    Parsing is skipped if all of these columns are already present.
    """
    if {"is_object", *fields} <= set(messages.columns):
        return messages
    sources = (_SOURCES.get(name, name) for name in fields)
    types = {
        name: _RAW_TYPES.get(name, schemas.SCORED_POST[name].dataType)
        for name in sources
    }
    return with_json_object(messages, "_post", "value", schemas.record(**types)).select(
        *messages.columns,
        F.col("_post").isNotNull().alias("is_object"),
        *(_decode_field(name).alias(name) for name in fields),
    )


def _decode_field(name: str) -> Column:
    field = F.col("_post")[_SOURCES.get(name, name)]
    if name == "sentence_count":
        return F.array_size(field)
    if name == "sentences":
        return F.transform(field, _decode_sentence)
    if name not in SCORES:
        return field
    # Spark parses the string "Infinity" as a number, but NaN is the only quoted number allowed here.
    is_quoted_infinity = (F.abs(field) == float("inf")) & F.col("value").rlike(
        rf'"{name}"\s*:\s*"'
    )
    return F.when(~is_quoted_infinity, field)


def _decode_sentence(entry: Column) -> Column:
    index = F.try_variant_get(entry, "$.index", "variant")
    matrix = F.try_variant_get(entry, "$.matrix", "array<variant>")
    return F.struct(
        F.try_variant_get(entry, "$.text", "string").alias("text"),
        F.when(F.schema_of_variant(index) == "BIGINT", index.try_cast("int")).alias(
            "index"
        ),
        F.transform(matrix, _decode_number).alias("matrix"),
    )


def _decode_number(value: Column) -> Column:
    number = value.try_cast("double")
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN") | F.isnan(number), number
    )


def post_id() -> Column:
    """Parse the message key as a post id; null unless it is ASCII digits that fit a bigint."""
    return F.when(F.col("key").rlike(r"\A[0-9]+\z"), F.col("key").try_cast("long"))


def arrival() -> Column:
    """Return a sort key that orders messages by arrival."""
    return F.struct(*schemas.ARRIVAL.names)


def message_day() -> Column:
    """Return a message's day partition, based on the end of its minute bucket."""
    return clock.day_key(clock.bucket_end("ts"))


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Flatten messages into typed columns, with the time keys that the tables and reports use."""
    bucket_end = clock.bucket_end("ts")
    return decode(messages, "keyword", "text", *SCORES).select(
        "shard",
        "shard_offset",
        post_id().alias("id"),
        "keyword",
        "text",
        *(F.nanvl(score, F.lit(None)).alias(score) for score in SCORES),
        bucket_end.alias("timestamp"),
        clock.day_key(bucket_end).alias("day"),
        clock.hour_key(bucket_end).alias("hour"),
        clock.format_datetime(bucket_end).alias("datetime"),
    )


def decode_valid_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode `keyword` and `fields`, dropping messages that lack a timestamp or a keyword."""
    timestamped = messages.filter(F.isnotnull("ts"))
    return decode(timestamped, "keyword", *fields).filter(F.isnotnull("keyword"))


def for_history(messages: DataFrame) -> DataFrame:
    """Return the valid messages whose scores are in range or missing."""
    return decode_valid_messages(messages, *SCORES).filter(~_has_bad_score())


def for_archive(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the valid messages whose key is a post id, adding it as `id`."""
    return (
        decode_valid_messages(messages, *fields)
        .withColumn("id", post_id())
        .filter(F.isnotnull("id"))
    )


def decode_with_valid_sentiment(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode the valid messages and keep those whose `sentiment` is in range."""
    return decode_valid_messages(messages, "sentiment", *fields).filter(
        is_valid_score("sentiment")
    )


def decode_for_storage(messages: DataFrame) -> DataFrame:
    """Decode all messages once for `for_history`, `for_archive` and `get_rejected_messages`.

    Only rejected messages keep their raw `value`.
    """
    is_rejected = F.coalesce(*_rejection_reasons().values()).isNotNull()
    decoded = decode(messages, "keyword", "text", *SCORES)
    return decoded.withColumn("value", F.when(is_rejected, F.col("value")))


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return one row per message and `target` table that rejects it, with the first `reason`.

    These are exactly the messages that `for_history` and `for_archive` filter out.
    """
    reasons = (
        F.struct(F.lit(target).alias("target"), reason.alias("reason"))
        for target, reason in _rejection_reasons().items()
    )
    return (
        decode(messages, "keyword", *SCORES)
        .select(*messages.columns, F.inline(F.array(*reasons)))
        .filter(F.isnotnull("reason"))
    )


def _rejection_reasons() -> dict[str, Column]:
    common_reason = (
        F.when(~F.col("is_object"), "bad_json")
        .when(F.isnull("keyword"), "no_keyword")
        .when(F.isnull("ts"), "no_time")
    )
    return {
        "history": common_reason.when(_has_bad_score(), "bad_score"),
        "archive": common_reason.when(post_id().isNull(), "bad_key"),
    }


def _has_bad_score() -> Column:
    return F.coalesce(
        ~is_valid_score("sentiment") | ~is_valid_score("weighted"), F.lit(False)
    )


def explode_sentences(messages: DataFrame) -> DataFrame:
    """Return one row per published sentence, with its class's probability as `confidence`."""
    return (
        decode(messages, "keyword", "sentences")
        .filter(F.isnotnull("keyword"))
        .select("*", F.posexplode("sentences").alias("position", "sentence"))
        .select(
            "shard",
            "shard_offset",
            "ts",
            "position",
            "keyword",
            "sentence.text",
            "sentence.index",
            F.get("sentence.matrix", F.col("sentence.index")).alias("confidence"),
        )
    )


def get_labeled_sentences(messages: DataFrame) -> DataFrame:
    """Return labeled examples: published sentences with a timestamp, text and a valid class."""
    return explode_sentences(messages).filter(
        F.isnotnull("ts") & F.isnotnull("text") & is_valid_class("index")
    )
