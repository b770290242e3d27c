"""Trending hashtags in the live feed, ranked by hour-over-hour growth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodtide import schemas
from moodtide.functions import clock
from moodtide.functions.text import normalize_tags
from moodtide.operators.hashtags import rank_trending_tags
from moodtide.operators.relational import collect_distinct_times, is_one_of
from moodtide.session import cached
from moodtide.sources.store import STATE_PREFIX, Store
from moodtide.sources.tables import TableSpec
from moodtide.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    compact_when_due,
    start_foreach_batch,
)
from moodtide.streaming.totals import add_stored_totals

_TAG_COUNT_SCHEMA = schemas.record(
    day=schemas.STRING, hour=schemas.LONG, tag=schemas.STRING, posts=schemas.LONG
)
SEEN_TAG_USES = TableSpec(
    f"{STATE_PREFIX}tag_uses",
    schemas.record(
        day=schemas.STRING, hour=schemas.LONG, tag=schemas.STRING, id=schemas.LONG
    ),
    ("hour", "tag", "id", "day"),
)
TAG_COUNTS = TableSpec("hourly_tags", _TAG_COUNT_SCHEMA, ("hour", "tag", "day"))
TRENDS = TableSpec(
    "trending_tags",
    StructType(
        [*_TAG_COUNT_SCHEMA, *schemas.record(previous=schemas.LONG, rank=schemas.INT)]
    ),
    ("hour", "rank", "day"),
)


def start_trending(
    feed: DataFrame, store: Store, limit: int = 10, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each hour's `limit` fastest-growing tags in `TRENDS`. A post counts once per tag."""
    tables = seen_table, counts_table, trends_table = [
        store.table(spec) for spec in (SEEN_TAG_USES, TAG_COUNTS, TRENDS)
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        compact_when_due(
            schedule, batch_id, *(table.before(batch_id) for table in tables)
        )
        with cached(batch_df.distinct()) as tag_uses_df:
            if not (hours := collect_distinct_times(tag_uses_df, "hour")):
                return
            seen_df = seen_table.before(batch_id).read_at("hour", hours)
            with cached(
                tag_uses_df.join(seen_df, list(SEEN_TAG_USES.key), "left_anti")
            ) as new_uses_df:
                increments_df = new_uses_df.groupBy(*TAG_COUNTS.key).agg(
                    F.count("*").alias("posts")
                )
                counts_table.upsert(
                    add_stored_totals(
                        increments_df, counts_table.before(batch_id), hours, "hour"
                    ),
                    batch_id,
                )
                seen_table.upsert(new_uses_df, batch_id)
        # A changed count is also the next hour's baseline, so re-rank that hour too.
        affected_hours = {hour + offset for hour in hours for offset in (0, clock.HOUR)}
        counts_df = counts_table.read_at(
            "hour", affected_hours | {hour - clock.HOUR for hour in hours}
        )
        ranked_df = rank_trending_tags(counts_df, limit).filter(
            is_one_of("hour", affected_hours)
        )
        trends_table.supersede(
            trends_table.before(batch_id).read_at("hour", affected_hours),
            ranked_df,
            batch_id,
        )

    hour = clock.floor_to(F.unix_seconds("ts"), clock.HOUR)
    tag = F.explode(normalize_tags("hashtags"))
    tagged_df = feed.select(clock.day_key(hour), hour, tag, "id").toDF(
        *SEEN_TAG_USES.schema.names
    )
    return start_foreach_batch(
        tagged_df, write_batch, store.checkpoint(TRENDS.name), schedule
    )
