"""Ingest JSON Lines feed files into a posts table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodtide import schemas
from moodtide.functions import clock
from moodtide.sources.feed import (
    filter_malformed_lines,
    parse_valid_posts,
    stream_lines,
)
from moodtide.sources.files import BATCH_BYTES
from moodtide.streaming.runner import AVAILABLE_NOW, Schedule, start_file_sink

STORED_POST = StructType([*schemas.POST, *schemas.record(day=schemas.STRING)])
MALFORMED_LINE = schemas.record(line=schemas.STRING, file=schemas.STRING)


def start_ingest(
    spark: SparkSession,
    feed_path: str,
    target: str,
    schedule: Schedule = AVAILABLE_NOW,
    batch_bytes: int = BATCH_BYTES,
) -> list[StreamingQuery]:
    """Ingest posts from each new feed file once and quarantine malformed lines unchanged."""
    lines = schedule.dealt_out(stream_lines(spark, feed_path, batch_bytes))
    posts = parse_valid_posts(lines).withColumn(
        "day", clock.day_key(F.unix_seconds("ts"))
    )
    checkpoint_root = f"{target}/_checkpoints"
    return [
        start_file_sink(
            posts, f"{target}/posts", f"{checkpoint_root}/posts", schedule, "day"
        ),
        start_file_sink(
            filter_malformed_lines(lines),
            f"{target}/broken",
            f"{checkpoint_root}/broken",
            schedule,
        ),
    ]


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(STORED_POST).parquet(f"{target}/posts")


def read_malformed_lines(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(MALFORMED_LINE).parquet(f"{target}/broken")
