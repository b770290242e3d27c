"""Running totals that live in a table instead of in a stream's state."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.functions import clock
from moodtide.functions.means import EXACT_TOTAL, to_exact_score, rounded_score
from moodtide.functions.scores import SCORES
from moodtide.operators.buckets import aggregate_by_window
from moodtide.sources.tables import KeyedTable

MINUTE_KEY = ("keyword", "day", "timestamp")
# With `count`, all that is needed to continue the means of a window exactly.
SCORE_SUMS = schemas.record(
    sentiment_total=EXACT_TOTAL,
    sentiment_count=schemas.LONG,
    weighted_total=EXACT_TOTAL,
    weighted_count=schemas.LONG,
)


def aggregate_score_sums(
    messages: DataFrame, length: int = clock.MINUTE, slide: int | None = None
) -> DataFrame:
    """The `count` and the `SCORE_SUMS` of decoded messages, per keyword and window."""
    return aggregate_by_window(
        messages,
        F.count("key").alias("count"),
        *(F.sum(to_exact_score(score)).alias(f"{score}_total") for score in SCORES),
        *(F.count(score).alias(f"{score}_count") for score in SCORES),
        length=length,
        slide=slide,
    )


def with_means(sums: DataFrame) -> DataFrame:
    """Add both stored scores to rows of `SCORE_SUMS`."""
    means = {
        score: rounded_score(f"{score}_total", f"{score}_count") for score in SCORES
    }
    return sums.withColumns(means)


def add_stored_totals(
    increments: DataFrame,
    table: KeyedTable,
    times: Collection[int],
    time: str = "timestamp",
) -> DataFrame:
    """Add to each row of `increments` the totals that `table` holds for its key.

    All columns outside the key are summed. `times` are the increments' values of the column `time`,
    and no other part of the table is read.
    """
    key = list(table.spec.key)
    stored = table.read_at(time, times).join(increments, key, "left_semi")
    return (
        stored.select(*increments.columns)
        .union(increments)
        .groupBy(*key)
        .agg(
            *(F.sum(name).alias(name) for name in increments.columns if name not in key)
        )
    )
