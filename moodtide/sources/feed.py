"""Readers for the raw post feed, a landing directory of Parquet or JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from moodtide import schemas
from moodtide.operators.json_objects import with_json_object
from moodtide.sources.files import BATCH_BYTES, file_stream

FORMATS = ("json", "parquet")


def read_posts(spark: SparkSession, path: str, file_format: str = "json") -> DataFrame:
    """Read the post feed as a batch DataFrame, skipping malformed JSON lines."""
    return _load_posts(spark.read, path, file_format)


def stream_posts(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read the post feed as a streaming DataFrame, skipping malformed JSON lines."""
    return _load_posts(file_stream(spark, batch_bytes), path, file_format)


def stream_lines(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream each raw `line` of the feed with its source `file`."""
    return _load_lines(file_stream(spark, batch_bytes), path)


def stream_notices(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream deletion notices from a landing directory of Parquet files."""
    return file_stream(spark, batch_bytes).schema(schemas.DELETION_NOTICE).parquet(path)


def parse_valid_posts(lines: DataFrame) -> DataFrame:
    """Parse posts from the lines that contain a single JSON object."""
    return _parse(lines).filter(F.isnotnull("post")).select("post.*")


def filter_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that do not parse as a single JSON object."""
    return _parse(lines).filter(F.isnull("post")).drop("post")


def _load_posts(
    reader: DataFrameReader | DataStreamReader, path: str, file_format: str
) -> DataFrame:
    if file_format == "json":
        return parse_valid_posts(_load_lines(reader, path))
    return reader.schema(schemas.POST).format(file_format).load(path)


def _load_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    return reader.text(path).selectExpr("value AS line", "_metadata.file_path AS file")


def _parse(lines: DataFrame) -> DataFrame:
    return with_json_object(lines, "post", "line", schemas.POST)
