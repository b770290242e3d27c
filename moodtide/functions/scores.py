"""Compute a post's two sentiment scores from its per-sentence class probabilities.

A *matrix* is an array of probabilities for classes 0 (very negative) to 4 (very positive). The
classes map to polarities -2 to +2, so both scores are in [-2, 2].
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtide.functions.columns import ColumnOrName, as_column

CLASS_NAMES = ("very_negative", "negative", "neutral", "positive", "very_positive")
CLASSES = range(len(CLASS_NAMES))
NEUTRAL = 2
SCORE_LIMIT = 2
SCORES = ("sentiment", "weighted")
SCORE_PLACES = 9


def is_valid_class(index: ColumnOrName) -> Column:
    return as_column(index).between(CLASSES[0], CLASSES[-1])


def is_valid_score(score: ColumnOrName) -> Column:
    """Check whether a score is in [-2, 2]. Returns false for NaN."""
    return as_column(score).between(-SCORE_LIMIT, SCORE_LIMIT)


def is_matrix(matrix: Column) -> Column:
    """Check whether an array has exactly five values, all in [0, 1]. Never returns null."""
    in_range = (F.array_min(matrix) >= 0.0) & (F.array_max(matrix) <= 1.0)
    # array_contains returns null when the value is absent and the array contains a null.
    has_no_nulls = ~F.array_contains(matrix, -1.0)
    return F.coalesce(
        (F.size(matrix) == len(CLASSES)) & in_range & has_no_nulls, F.lit(False)
    )


def predicted_class(matrix: ColumnOrName) -> Column:
    """Return the most probable class (argmax), breaking ties by lowest index."""
    return (F.array_position(matrix, F.array_max(matrix)) - 1).cast("int")


def probability_columns(matrix: ColumnOrName) -> list[Column]:
    """Expand a probability array into columns `p0` to `p4`."""
    return [F.get(matrix, index).alias(f"p{index}") for index in CLASSES]


def post_sentiment(matrices: ColumnOrName) -> Column:
    """Average the predicted class's polarity times its probability across sentences."""
    return _mean(matrices, lambda p: F.array_max(p) * (predicted_class(p) - NEUTRAL))


def published_sentiment(sentences: ColumnOrName) -> Column:
    """Compute `post_sentiment` using the class stored in each sentence's `index` field."""
    return _mean(
        sentences, lambda s: F.get(s["matrix"], s["index"]) * (s["index"] - NEUTRAL)
    )


def post_weighted_sentiment(matrices: ColumnOrName) -> Column:
    """Average the expected polarity across sentences."""

    def expected_polarity(p: Column) -> Column:
        return 2.0 * (F.get(p, 4) - F.get(p, 0)) + (F.get(p, 3) - F.get(p, 1))

    return _mean(matrices, expected_polarity)


def _mean(items: ColumnOrName, value_fn: Callable[[Column], Column]) -> Column:
    total = F.aggregate(items, F.lit(0.0), lambda acc, item: acc + value_fn(item))
    return F.try_divide(total, F.size(items))
