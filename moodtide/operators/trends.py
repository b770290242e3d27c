"""Time series analysis of volume and sentiment per keyword.

Minute-level windows are partitioned into time blocks, so even a keyword with years of history is
spread over many tasks. Windows partitioned by keyword alone only run on hourly or daily rollups,
whose size depends on the time range rather than the post volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moodtide.functions import clock
from moodtide.functions.means import weighted_mean_from_points, points
from moodtide.functions.scores import SCORE_PLACES, SCORES
from moodtide.operators.reports import roll_up_hourly, roll_up

HOURS_PER_DAY = clock.DAY // clock.HOUR

_LOOKBACKS_PER_BLOCK = 12
# The weights of older values are too small to matter at double precision.
_LOOKBACK_HALF_LIVES = 64


def compute_daily_changes(history: DataFrame) -> DataFrame:
    """Roll up by keyword and day, with changes from the previous calendar day if it has data."""
    day_number = F.unix_date(F.to_date("day", "yyyyMMdd"))
    previous_day_window = (
        Window.partitionBy("keyword").orderBy(day_number).rangeBetween(-1, -1)
    )
    return roll_up(history, F.col("day")).select(
        "keyword",
        "day",
        "count",
        *SCORES,
        *(
            (F.col(name) - F.first(name).over(previous_day_window)).alias(
                f"{name}_change"
            )
            for name in ("count", "sentiment")
        ),
    )


def compute_rolling_scores(
    history: DataFrame, window_seconds: int = clock.HOUR
) -> DataFrame:
    """Compute count-weighted scores over the `window_seconds` ending at each stored minute."""
    trailing_window = _block_window().rangeBetween(1 - window_seconds, 0)
    count = F.sum("count").over(trailing_window)
    return (
        _assign_overlapping_blocks(history, window_seconds)
        .select(
            "keyword",
            "timestamp",
            "_is_copy",
            F.count("*").over(trailing_window).alias("minutes"),
            count.alias("count"),
            *(
                weighted_mean_from_points(
                    F.sum(points(s)).over(trailing_window), count
                ).alias(s)
                for s in SCORES
            ),
        )
        .filter(~F.col("_is_copy"))
        .drop("_is_copy")
    )


def compute_sentiment_ewma(
    history: DataFrame, half_life: int = 15 * clock.MINUTE
) -> DataFrame:
    """Compute `level`, an exponentially weighted moving average of sentiment with `half_life`.

    The recurrence unrolls into a weighted sum: each minute's initial weight depends on the gap
    before it and then decays exponentially. Measuring the decay from the start of the block
    reduces this to a cumulative sum.
    """

    def decay_factor(since: Column) -> Column:
        return F.pow(F.lit(0.5), (F.col("timestamp") - since) / half_life)

    window = _block_window()
    alpha = 1 - F.coalesce(decay_factor(F.lag("timestamp").over(window)), F.lit(0.0))
    scale = decay_factor(F.col("_block"))
    level = (
        F.sum("_term").over(window.rowsBetween(Window.unboundedPreceding, 0)) * scale
    )
    minutes = history.select("keyword", "timestamp", F.col("sentiment").cast("double"))
    return (
        _assign_overlapping_blocks(
            minutes.filter(F.isnotnull("sentiment")), _LOOKBACK_HALF_LIVES * half_life
        )
        .withColumn("_term", F.col("sentiment") * alpha / scale)
        .withColumn("level", F.round(level, SCORE_PLACES))
        .filter(~F.col("_is_copy"))
        .select(*minutes.columns, "level")
    )


def _assign_overlapping_blocks(minutes: DataFrame, lookback: int) -> DataFrame:
    """Add the block start as `_block`, copying each block's last `lookback` seconds to the next."""
    block_seconds = _LOOKBACKS_PER_BLOCK * lookback
    source_block = clock.floor_to("timestamp", block_seconds)
    overlap_block = clock.floor_to(F.col("timestamp") + lookback, block_seconds)
    blocks = F.explode(F.array_distinct(F.array(source_block, overlap_block)))
    return minutes.withColumn("_block", blocks).withColumn(
        "_is_copy", F.col("_block") != source_block
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy("keyword", "_block").orderBy("timestamp")


def forward_fill_hours(history: DataFrame) -> DataFrame:
    """Forward-fill sentiment from each keyword's first hour to its last, with each value's age."""
    window = Window.partitionBy("keyword").orderBy("hour")
    observation = F.when(F.isnotnull("sentiment"), F.struct("hour", "sentiment"))
    gap_end = F.coalesce(F.lead("hour").over(window) - clock.HOUR, "hour")
    return (
        roll_up_hourly(history)
        .withColumns(
            {
                "known": F.last(observation, ignorenulls=True).over(window),
                "until": gap_end,
            }
        )
        .withColumn("slot", F.explode(F.sequence("hour", "until", F.lit(clock.HOUR))))
        .select(
            "keyword",
            clock.hour_key("slot").alias("datetime"),
            F.when(F.col("slot") == F.col("hour"), F.col("count"))
            .otherwise(0)
            .alias("count"),
            "known.sentiment",
            ((F.col("slot") - F.col("known.hour")) / clock.HOUR)
            .cast("int")
            .alias("age_hours"),
        )
    )


def detect_spikes(
    history: DataFrame,
    baseline_hours: int = HOURS_PER_DAY,
    z_threshold: int = 3,
    min_count: int = 10,
) -> DataFrame:
    """Return hours whose count has a z-score above `z_threshold` against the prior `baseline_hours`.

    Missing hours count as 0 without being materialized, and the test uses exact integer arithmetic.
    """
    keyword_window = Window.partitionBy("keyword").orderBy("hour")
    baseline_window = keyword_window.rangeBetween(-baseline_hours * clock.HOUR, -1)
    count = F.col("count").cast("decimal(18,0)")
    total = F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
    sum_of_squares = F.coalesce(F.sum(count * count).over(baseline_window), F.lit(0))
    scaled_deviation = F.col("excess")
    scaled_variance = F.col("spread")
    return (
        roll_up_hourly(history)
        .withColumns(
            {
                "age": F.col("hour") - F.min("hour").over(keyword_window),
                "total": total,
                "excess": baseline_hours * count - total,
                "spread": baseline_hours * sum_of_squares - total * total,
            }
        )
        .filter(
            (F.col("age") >= baseline_hours * clock.HOUR)
            & (F.col("count") >= min_count)
        )
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance)
        )
        .select(
            "keyword",
            clock.hour_key("hour").alias("datetime"),
            "count",
            (F.col("total").cast("double") / baseline_hours).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_hours).alias("baseline_sd"),
        )
    )


def build_day_profiles(history: DataFrame) -> DataFrame:
    """Return each keyword's `total` count and an `hours` array of metrics for hours 0 to 23."""
    by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour", F.struct("count", *SCORES)))
    )
    all_hours = F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))
    return (
        roll_up(history, clock.hour_of_day("timestamp").alias("hour"))
        .groupBy("keyword")
        .agg(F.sum("count").alias("total"), by_hour.alias("hours"))
        .withColumn("hours", F.transform(all_hours, lambda hour: F.col("hours")[hour]))
    )


def aggregate_by_hour_of_day(history: DataFrame) -> DataFrame:
    """Return 24 rows per keyword with the count, volume share and scores for each hour of day."""
    count = F.coalesce("figures.count", F.lit(0))
    return (
        build_day_profiles(history)
        .select("keyword", "total", F.posexplode("hours").alias("hour", "figures"))
        .select(
            "keyword",
            "hour",
            count.alias("count"),
            F.try_divide(count, "total").alias("share"),
            *(f"figures.{score}" for score in SCORES),
        )
    )
