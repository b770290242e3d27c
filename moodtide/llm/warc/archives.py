"""Write deduplicated web archives, read archives, and resolve their revisit records.

A *capture* has a `capture_id`, a `url`, an ISO 8601 `date`, `http_headers` and a `payload`.
Resolved records are also valid captures, so `write_archives(resolve_revisits(read_archives(...)))`
deduplicates existing archives. Executors open files directly, on any file system accessible to
both Hadoop and Arrow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodtide.llm.texts import slice_batches, sanitize_text
from moodtide.llm.warc.files import read_file, write_files
from moodtide.llm.warc.records import RESPONSE, REVISIT, capture_record
from moodtide.operators.relational import broadcast_if_small, first_per_key, skew_join
from moodtide.session import materialize, ship_library
from moodtide.sources.files import Location

RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "stated_digest": pa.string(),
        "capture_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)

_HTML_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UUID_PARTS = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
_REVISIT_ROW_BYTES = 200
_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 4096


def page_captures(pages: DataFrame) -> DataFrame:
    """Convert pages (`page_id`, `url`, `html`) to captures with UTF-8 HTML payloads."""
    return pages.select(
        F.col("page_id").alias("capture_id"),
        "url",
        F.lit(None).cast("string").alias("date"),
        F.lit(None).cast("binary").alias("http_headers"),
        sanitize_text("html").cast("binary").alias("payload"),
    )


def write_archives(
    captures: DataFrame, output_dir: str, min_bytes: int = 1000, file_bytes: int = 2**30
) -> DataFrame:
    """Write one record per capture to a new or empty `output_dir` and return each file's `path`.

    Payloads of at least `min_bytes` are deduplicated: the capture with the highest id (then date
    and url) becomes the response and the others become revisit records. Smaller payloads are not
    worth the overhead of a reference. Finding duplicates shuffles only headers; payloads are
    shuffled only if the revisits cannot be broadcast.

    All records get new WARC headers. A null payload defaults to empty, a null date to the current
    time, and missing HTTP headers to those of an HTML page. Null ids rank lowest. Spaces and
    control characters in URLs are percent-encoded. Duplicate rows produce duplicate records, and
    empty input produces no archive files.
    """
    spark = captures.sparkSession
    ship_library(spark)
    target = Location(spark, output_dir)
    if target.children():
        raise ValueError(f"{output_dir} is not empty")
    target.make_folder()
    output_dir, now = target.absolute(), datetime.now(timezone.utc).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )

    records = _with_warc_headers(captures, output_dir, now)
    revisits = materialize(_find_revisits(records, min_bytes), "revisits")
    row_bytes = _REVISIT_ROW_BYTES + F.coalesce(
        F.octet_length("original.url"), F.lit(0)
    )
    records = records.join(broadcast_if_small(revisits, row_bytes), "record_id", "left")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stem = f"{output_dir}/part-{TaskContext.get().partitionId():05}"
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        for path in write_files(map(capture_record, rows), stem, now, file_bytes):
            yield pa.record_batch({"path": [path]})

    deduplicated = records.withColumn(
        "payload", F.when(F.isnull("original"), F.col("payload"))
    )
    # Sort deterministically so that a retried task writes identical files.
    sorted_records = deduplicated.sortWithinPartitions("capture_id", "record_id")
    files = materialize(
        sorted_records.mapInArrow(write_partition, "path string"), "archive-files"
    )
    (target / "_SUCCESS").write_text("")
    return files


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from the `.warc` and `.warc.gz` files in `input_dir`.

    Files are streamed, so they can be any size. A corrupt file fails the job with an error that
    includes its path.
    """
    ship_library(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for record in read_file(path):
                rows.append(record)
                buffered_bytes += len(record["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, inherit: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy each response's `inherit` columns and capture id (as `original_id`) to its revisits.

    The join key is the referenced record id, or the payload digest if there is no reference. If the
    response is not in `records`, the copied columns are null. To avoid shuffling payloads, compute
    any derived columns first and inherit those instead.
    """
    records = records.drop("original_id")
    responses = records.where(F.col("record_type") == RESPONSE)
    candidates = responses.select(
        F.explode(F.array_compact(F.array("record_id", "stated_digest"))).alias(
            "target"
        ),
        F.struct(F.col("capture_id").alias("original_id"), *inherit).alias("original"),
        "record_id",
    )
    originals = first_per_key(
        candidates, ["target"], [F.desc("original.original_id"), "record_id"]
    )
    revisits = records.where(F.col("record_type") == REVISIT).select(
        F.coalesce("refers_to", "stated_digest").alias("target"),
        F.struct(*records.drop(*inherit).columns).alias("own"),
    )
    resolved = skew_join(revisits, originals, ["target"], "left").select(
        "own.*", "original.*"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _with_warc_headers(captures: DataFrame, output_dir: str, now: str) -> DataFrame:
    payload = F.coalesce("payload", F.lit(b""))
    html_headers = F.format_string(_HTML_HEADERS, F.length(payload)).cast("binary")
    return captures.select(
        F.col("capture_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce("date", F.lit(now)).alias("date"),
        F.coalesce(F.nullif("http_headers", F.lit(b"")), html_headers).alias(
            "http_headers"
        ),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    ).withColumn("record_id", _record_id(output_dir))


def _record_id(output_dir: str) -> Column:
    """Build a name-based UUID that differs between archives but is stable on recomputation."""
    name = F.to_json(F.struct(F.lit(output_dir), "capture_id", "url", "date", "digest"))
    return F.regexp_replace(F.sha1(name), _UUID_PARTS, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `record_id` of each capture with a duplicate payload and its `original` header."""
    header = F.struct("capture_id", "date", "url", "record_id").alias("header")
    large_records = records.where(F.length("payload") >= min_bytes)
    headers = materialize(large_records.select("digest", header), "archive-headers")
    originals = (
        headers.groupBy("digest")
        .agg(F.max("header").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return (
        skew_join(headers, originals, ["digest"])
        .where(F.col("header.record_id") != F.col("original.record_id"))
        .select("header.record_id", "original")
        .distinct()
    )
