"""Extract tokens, sentences and hashtags from post text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtide.functions.columns import ColumnOrName

# Regex patterns for tokens, sentences, hashtags (capture group 1) and account mentions.
TOKEN = r"[\p{L}\p{N}_]+"
SENTENCE = r"[^.!?\s][^.!?]*[.!?]*"
HASHTAG = r"(?:^|[^\p{L}\p{N}_])#([\p{L}\p{N}_]+)"
MENTION = r"@[a-zA-Z0-9_]*"


def tokens(text: ColumnOrName) -> Column:
    """Extract lowercased runs of letters, numbers and underscores, keeping order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)


def distinct_tokens(text: ColumnOrName) -> Column:
    return F.array_distinct(tokens(text))


def clean(text: ColumnOrName, strip_mentions: bool = False) -> Column:
    """Prepare text for model input by removing `#`, so hashtags become plain words.

    Mentions are kept unless `strip_mentions` is set, as stripping them also breaks email addresses.
    """
    if strip_mentions:
        text = F.regexp_replace(text, MENTION, "")
    return F.replace(text, F.lit("#"), F.lit(""))


def sentences(text: ColumnOrName) -> Column:
    """Split text into sentences, preserving order and trailing punctuation."""
    return F.regexp_extract_all(text, F.lit(SENTENCE), 0)


def hashtags(feed_tags: ColumnOrName, text: ColumnOrName) -> Column:
    """Return a post's hashtags without `#`, from `feed_tags` or, if that is null, from `text`."""
    return F.coalesce(
        F.array_compact(feed_tags),
        F.regexp_extract_all(text, F.lit(HASHTAG), 1),
        F.array().cast("array<string>"),
    )


def normalize_tags(tags: ColumnOrName) -> Column:
    """Lowercase and deduplicate an array of tags, dropping nulls."""
    return F.array_distinct(
        F.transform(F.array_compact(tags), lambda tag: F.lower(tag))
    )


def digest(text: ColumnOrName) -> Column:
    """Return the binary SHA-256 hash of `text`, for use as a fixed-size join key."""
    return F.unhex(F.sha2(text, 256))
