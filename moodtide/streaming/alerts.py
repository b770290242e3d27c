"""Raise one alert for each run of consecutive minutes with negative sentiment for a keyword."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodtide import schemas
from moodtide.functions import clock
from moodtide.functions.means import EXACT_TOTAL, to_exact_score, rounded_score
from moodtide.operators.buckets import aggregate_by_window
from moodtide.operators.messages import decode_with_valid_sentiment
from moodtide.operators.relational import (
    collect_min_max,
    collect_distinct_times,
    skew_join,
)
from moodtide.operators.spans import merge_spans
from moodtide.session import cached
from moodtide.sources.store import Store
from moodtide.sources.tables import KeyedTable, TableSpec
from moodtide.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    compact_when_due,
    start_foreach_batch,
)
from moodtide.streaming.totals import MINUTE_KEY, add_stored_totals

MINUTE_TOTALS = TableSpec(
    "alert_minutes",
    schemas.record(
        keyword=schemas.STRING,
        day=schemas.STRING,
        timestamp=schemas.LONG,
        messages=schemas.LONG,
        total=EXACT_TOTAL,
    ),
    MINUTE_KEY,
)
# Alerts are partitioned by the day of their last minute.
ALERTS = TableSpec(
    "negative_alerts",
    schemas.record(
        keyword=schemas.STRING,
        day=schemas.STRING,
        first_minute=schemas.LONG,
        last_minute=schemas.LONG,
        messages=schemas.LONG,
        lowest=schemas.SCORE,
    ),
    ("keyword", "day", "first_minute"),
)


@dataclass(frozen=True)
class AlertRule:
    """Alert on at least `minutes` consecutive minutes with mean sentiment at most `threshold`."""

    threshold: Decimal = Decimal("-0.2")
    minutes: int = 3

    def find(self, totals: DataFrame) -> DataFrame:
        """Detect alerts in `MINUTE_TOTALS` rows."""
        negative_minutes = totals.select(
            "keyword",
            F.col("timestamp").alias("start"),
            F.col("timestamp").alias("end"),
            "messages",
            rounded_score("total", "messages").alias("lowest"),
        ).filter(F.col("lowest") <= self.threshold)
        return (
            merge_spans(
                negative_minutes,
                clock.MINUTE,
                clock.DAY,
                {"messages": F.sum, "lowest": F.min},
            )
            .filter(F.col("end") - F.col("start") >= (self.minutes - 1) * clock.MINUTE)
            .withColumn("day", clock.day_key("end"))
            .withColumnsRenamed({"start": "first_minute", "end": "last_minute"})
        )


DEFAULT_RULE = AlertRule()


def start_alerts(
    messages: DataFrame,
    store: Store,
    rule: AlertRule = DEFAULT_RULE,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep `ALERTS` up to date. A late message may create, extend, split or retract an alert."""
    totals = store.table(MINUTE_TOTALS)
    alerts = store.table(ALERTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        compact_when_due(
            schedule, batch_id, totals.before(batch_id), alerts.before(batch_id)
        )
        agg_exprs = F.count("*").alias("messages"), F.sum(
            to_exact_score("sentiment")
        ).alias("total")
        with cached(aggregate_by_window(batch_df, *agg_exprs)) as batch_totals:
            if minutes := collect_distinct_times(batch_totals, "timestamp"):
                totals.upsert(
                    add_stored_totals(batch_totals, totals.before(batch_id), minutes),
                    batch_id,
                )
                _refresh_alerts(
                    alerts, totals, batch_totals, minutes[0], rule, batch_id
                )

    decoded = decode_with_valid_sentiment(messages).select("keyword", "ts", "sentiment")
    return start_foreach_batch(
        decoded, process_batch, store.checkpoint(ALERTS.name), schedule
    )


def _refresh_alerts(
    alerts: KeyedTable,
    totals: KeyedTable,
    batch_totals: DataFrame,
    first_changed_minute: int,
    rule: AlertRule,
    batch_id: int,
) -> None:
    """Recompute alerts for each changed keyword, looking back far enough to cover complete runs.

    Recomputation starts one minimum alert duration before the keyword's first changed minute, or
    at the start of a stored alert that overlaps this lookback, whichever is earlier.
    """
    lookback = rule.minutes * clock.MINUTE
    cutoffs = batch_totals.groupBy("keyword").agg(
        (F.min("timestamp") - lookback).alias("since")
    )
    stale_alerts = (
        alerts.before(batch_id)
        .read_between("last_minute", first_changed_minute - lookback)
        .join(cutoffs, "keyword")
        .filter(F.col("last_minute") >= F.col("since"))
    )
    start_times = stale_alerts.select(
        "keyword", F.col("first_minute").alias("since")
    ).union(cutoffs)
    earliest_start, _ = collect_min_max(start_times, "since")
    start_times = start_times.groupBy("keyword").agg(F.min("since").alias("since"))
    minute_totals = skew_join(
        totals.read_between("timestamp", earliest_start), start_times, ["keyword"]
    )
    new_alerts = rule.find(minute_totals.filter(F.col("timestamp") >= F.col("since")))
    alerts.supersede(stale_alerts, new_alerts, batch_id)
