"""Start streaming queries and await their termination.

No stream uses Spark's state store, which would either grow unbounded or drop late rows. State is
kept in tables partitioned by day, and a micro-batch reads only the periods that it affects.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodtide.sources.maintenance import compact_closed_days
from moodtide.sources.tables import KeyedTable

BatchWriter = Callable[[DataFrame, int], None]

_POLL_SECONDS = 1


@dataclass(frozen=True)
class Schedule:
    """Trigger, late data, compaction and parallelism settings for a stream.

    `every` is the trigger interval in seconds. If unset, the stream processes all available data
    and stops.

    By default every message counts, however late it is. With `lateness`, the minute history and the
    sliding windows drop messages that arrive more than that many seconds after they were sent,
    so that older published results do not change.

    Every `compact_every` batches, a stream compacts the closed day partitions of its own tables
    that have more than `compact_every` writes.

    A micro-batch often consists of one file or a few shards, which would leave most cores idle
    during parsing or scoring. With `tasks`, every batch is first repartitioned evenly into that
    many partitions.
    """

    every: int | None = None
    lateness: int | None = None
    compact_every: int = 30
    tasks: int | None = None

    def in_time(self, messages: DataFrame) -> DataFrame:
        if self.lateness is None:
            return messages
        deadline = F.col("ts") + F.make_dt_interval(secs=F.lit(self.lateness))
        return messages.filter(F.col("arrived_at") <= deadline)

    def dealt_out(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.tasks) if self.tasks else df


AVAILABLE_NOW = Schedule()


def available_now_on_all_cores(spark: SparkSession) -> Schedule:
    """Return an available-now schedule with one task per cluster core."""
    return Schedule(tasks=spark.sparkContext.defaultParallelism)


def start_foreach_batch(
    stream_df: DataFrame, write_batch: BatchWriter, checkpoint: str, schedule: Schedule
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch`, which must be idempotent."""
    return _start_query(
        schedule.dealt_out(stream_df).writeStream.foreachBatch(write_batch),
        checkpoint,
        schedule,
    )


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union named streams so that a single writer sees them all. Use `side` to extract each one."""
    tagged_dfs = (df.select(F.struct("*").alias(name)) for name, df in streams.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def side(batch_df: DataFrame, stream_name: str) -> DataFrame:
    return batch_df.filter(F.isnotnull(stream_name)).select(f"{stream_name}.*")


def start_file_sink(
    stream_df: DataFrame,
    output_dir: str,
    checkpoint: str,
    schedule: Schedule,
    *partition_by: str,
) -> StreamingQuery:
    """Append every row exactly once to a Parquet table."""
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", output_dir)
        .partitionBy(*partition_by)
    )
    return _start_query(writer, checkpoint, schedule)


def compact_when_due(schedule: Schedule, batch_id: int, *tables: KeyedTable) -> None:
    if batch_id and batch_id % schedule.compact_every == 0:
        for table in tables:
            compact_closed_days(table, schedule.compact_every)


def wait_for(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _start_query(
    writer: DataStreamWriter, checkpoint: str, schedule: Schedule
) -> StreamingQuery:
    if schedule.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.every} seconds")
    return writer.option("checkpointLocation", checkpoint).start()
