"""Message topics that connect the scoring service to the storage service."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.sources.files import BATCH_BYTES, Location, file_stream, write_once

TOPIC = "sentiment"
KAFKA_SCHEME = "kafka://"
TIME_HEADER = "ts"

_ESTIMATED_MESSAGE_BYTES = 1024


class Topic(Protocol):
    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Publish rows of `key`, `value` and `ts`. Retries must reuse the same `batch_name`."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, using the `schemas.MESSAGE` schema."""


def open_topic(
    address: str, name: str = TOPIC, batch_bytes: int = BATCH_BYTES
) -> Topic:
    """Open a topic at `kafka://<servers>` or in a directory, read in batches of `batch_bytes`."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopic(
            address.removeprefix(KAFKA_SCHEME), name, batch_bytes=batch_bytes
        )
    return FolderTopic(address, name, batch_bytes=batch_bytes)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, with one subdirectory per published batch.

    Each batch is committed by an atomic rename, and existing batches are skipped. Multiple
    producers can share the topic. `options` are passed to Spark's file source.
    """

    root: str
    name: str = TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    batch_bytes: int = BATCH_BYTES

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Publish a batch. Replayed messages keep their original arrival time, shard and offset."""
        if "arrived_at" not in messages.columns:
            messages = messages.withColumns(
                {
                    "arrived_at": F.current_timestamp(),
                    "shard": F.xxhash64(F.lit(batch_name)),
                    "shard_offset": F.monotonically_increasing_id(),
                }
            )
        folder = self._folder(messages.sparkSession)
        write_once(messages.select(*schemas.MESSAGE.names), folder, batch_name)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = file_stream(spark, self.batch_bytes).options(**self.options)
        folder = self._folder(spark).path
        return reader.schema(schemas.MESSAGE).parquet(folder, recursiveFileLookup=True)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        reader = spark.read.schema(schemas.MESSAGE)
        return reader.parquet(self._folder(spark).path, recursiveFileLookup=True)

    def _folder(self, spark: SparkSession) -> Location:
        folder = Location(spark, self.root) / self.name
        folder.make_folder()
        return folder


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires the `spark-sql-kafka` package."""

    servers: str
    name: str = TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    batch_bytes: int = BATCH_BYTES

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        writer = to_kafka_records(messages).write.format("kafka")
        writer.options(**self._options(topic=self.name)).save()

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            includeHeaders="true",
            maxOffsetsPerTrigger=str(self.batch_bytes // _ESTIMATED_MESSAGE_BYTES + 1),
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records.

    The JSON value has no time field, so `ts` is sent in a header as epoch microseconds.
    """
    micros = F.unix_micros("ts").cast("string").cast("binary")
    header = F.struct(F.lit(TIME_HEADER).alias("key"), micros.alias("value"))
    return messages.select("key", "value", F.array(header).alias("headers"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records to messages, using the Kafka timestamp if the time header is missing."""
    header = F.get(F.filter("headers", lambda entry: entry["key"] == TIME_HEADER), 0)
    event_time = F.timestamp_micros(header["value"].cast("string").try_cast("long"))
    return records.select(
        F.col("key").cast("string"),
        F.col("value").cast("string"),
        F.coalesce(event_time, "timestamp").alias("ts"),
        F.col("timestamp").alias("arrived_at"),
        F.col("partition").cast("long").alias("shard"),
        F.col("offset").alias("shard_offset"),
    )
