"""Means computed from exact sums, so results are independent of partitioning and batching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from moodtide import schemas
from moodtide.functions.columns import ColumnOrName, as_column
from moodtide.functions.scores import SCORE_PLACES

# Spark adds ten digits of precision to a decimal sum, enough for 10^13 scores per group.
EXACT_SCORE = DecimalType(SCORE_PLACES + 4, SCORE_PLACES)
EXACT_TOTAL = DecimalType(EXACT_SCORE.precision + 10, SCORE_PLACES)
POINTS_PER_UNIT = 10**schemas.SCORE.scale


def to_exact_score(score: ColumnOrName) -> Column:
    """Cast a post's score to a decimal with scale 9."""
    return as_column(score).cast(EXACT_SCORE)


def rounded_score(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an exact total by a count and round to three decimal places, half away from zero."""
    return F.round(F.try_divide(total, count), schemas.SCORE.scale).cast(schemas.SCORE)


def rounded_mean(score: ColumnOrName) -> Column:
    """Aggregate non-null scores into a mean, rounded to the stored scale."""
    return rounded_score(F.sum(to_exact_score(score)), F.count(score))


def points(score: ColumnOrName, count: ColumnOrName = "count") -> Column:
    """Return a stored score times its count in points (integer thousandths), which sum exactly."""
    return (as_column(score) * POINTS_PER_UNIT).cast("long") * as_column(count)


def weighted_mean_from_points(
    total: ColumnOrName, count: ColumnOrName = "count"
) -> Column:
    """Return the count-weighted mean from summed points, or null if the total count is zero."""
    return F.try_divide(total, as_column(count) * POINTS_PER_UNIT)
