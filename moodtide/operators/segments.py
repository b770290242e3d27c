"""Detect change points in each keyword's sentiment history using binary segmentation."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions import clock
from moodtide.functions.means import POINTS_PER_UNIT, weighted_mean_from_points
from moodtide.operators.reports import roll_up_hourly

_SEGMENT_SCHEMA = "keyword string, first_hour long, last_hour long, hours long, count long, points long"
# Gains this close to the maximum are compared again as exact fractions.
_NEAR_TIE_RATIO = 1 - 1e-6

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def segment_by_change_points(
    history: DataFrame, min_hours: int = 6, min_gain: float = 5
) -> DataFrame:
    """Return one row per keyword and segment of stable sentiment.

    A segment is split at the point that best separates the count-weighted means, provided the
    squared error falls by more than `min_gain` and both sides keep at least `min_hours` hours with
    data. The search is recursive, so it runs in Python on hourly rollups, which have at most 8,784
    rows per keyword per year.
    """

    def segment_keyword(hourly: pa.Table) -> pa.Table:
        hourly = hourly.sort_by("hour")
        cum_counts = np.concatenate([[0], np.cumsum(hourly["count"].to_numpy())])
        cum_points = np.concatenate(
            [[0], np.cumsum(hourly["sentiment_points"].to_numpy())]
        )
        starts, stops = np.array(
            list(_split(cum_counts, cum_points, min_hours, min_gain))
        ).T
        return pa.table(
            {
                "keyword": hourly["keyword"].take(starts),
                "first_hour": hourly["hour"].take(starts),
                "last_hour": hourly["hour"].take(stops - 1),
                "hours": stops - starts,
                "count": cum_counts[stops] - cum_counts[starts],
                "points": cum_points[stops] - cum_points[starts],
            }
        )

    return (
        roll_up_hourly(history.filter(F.isnotnull("sentiment") & (F.col("count") > 0)))
        .select("keyword", "hour", "count", "sentiment_points")
        .groupBy("keyword")
        .applyInArrow(segment_keyword, _SEGMENT_SCHEMA)
        .select(
            "keyword",
            *(clock.hour_key(name).alias(name) for name in ("first_hour", "last_hour")),
            "hours",
            "count",
            weighted_mean_from_points("points").alias("sentiment"),
        )
    )


def _split(
    cum_counts: np.ndarray, cum_points: np.ndarray, min_hours: int, min_gain: float
) -> Iterator[tuple[int, int]]:
    """Yield each final segment's `[start, stop)` index range, given prefix sums starting at 0."""
    stack = [(0, len(cum_counts) - 1)]
    while stack:
        start, stop = stack.pop()
        split_indices = np.arange(start + min_hours, stop - min_hours + 1)
        if len(split_indices):
            left = [
                cumsum[split_indices] - cumsum[start]
                for cumsum in (cum_counts, cum_points)
            ]
            right = [
                cumsum[stop] - cumsum[split_indices]
                for cumsum in (cum_counts, cum_points)
            ]
            best, gain = _find_best_split(np.array([*left, *right]))
            if gain > min_gain:
                stack += [(start, split_indices[best]), (split_indices[best], stop)]
                continue
        yield start, stop


def _find_best_split(split_totals: np.ndarray) -> tuple[int, Fraction]:
    """Return the index and gain of the first column of `split_totals` with the maximum gain."""
    approx_gains = _split_gain(*split_totals.astype(float))
    candidates = np.flatnonzero(approx_gains >= approx_gains.max() * _NEAR_TIE_RATIO)
    exact_gains = {
        i: _split_gain(*map(Fraction, split_totals[:, i].tolist())) for i in candidates
    }
    return max(exact_gains.items(), key=lambda item: item[1])


def _split_gain(left_count, left_points, right_count, right_points):
    mean_diff = (
        left_points / left_count - right_points / right_count
    ) / POINTS_PER_UNIT
    return left_count * right_count / (left_count + right_count) * mean_diff**2
