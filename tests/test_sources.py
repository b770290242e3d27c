"""Tests for topics, feed ingestion and the JSON export."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.sources import export, topics
from moodtide.sources.datasets import read_table, stream_table
from moodtide.sources.feed import read_posts
from moodtide.streaming import ingest
from moodtide.streaming.runner import AVAILABLE_NOW, start_file_sink, wait_for
from tests.builders import at, message, minute, collect_sorted_rows, table


def test_publish_is_idempotent_per_batch(spark, tmp_path):
    topic = topics.open_topic(str(tmp_path))
    batch = table(spark, "messages", [message(1, 0), message(2, 0)]).select(
        "key", "value", "ts"
    )
    for batch_name in ("first", "first", "second"):
        topic.publish(batch, batch_name)
    assert collect_sorted_rows(topic.read(spark), "key") == [
        ("1",),
        ("1",),
        ("2",),
        ("2",),
    ]
    assert topic.read(spark).select("shard", "shard_offset").distinct().count() == 4
    assert (tmp_path / "sentiment").is_dir()


def test_kafka_records_preserve_event_time(spark):
    assert topics.open_topic("kafka://a:1,b:2", "moods") == topics.KafkaTopic(
        "a:1,b:2", "moods"
    )
    sent = table(spark, "messages", [message(1, 0.000123, text="川"), message(2, None)])
    records = topics.to_kafka_records(sent).withColumns(
        {
            "key": F.col("key").cast("binary"),
            "value": F.col("value").cast("binary"),
            "timestamp": F.lit(at(9)),
            "partition": F.lit(3),
            "offset": F.lit(7).cast("long"),
        }
    )
    received = topics.from_kafka_records(records)
    assert received.schema.simpleString() == schemas.MESSAGE.simpleString()
    expected = sent.withColumn("ts", F.coalesce("ts", F.lit(at(9))))
    assert collect_sorted_rows(received, "key", "value", "ts") == collect_sorted_rows(
        expected, "key", "value", "ts"
    )


def test_stream_table_supports_directory_input(spark, odd_dir, tmp_path):
    log = read_table(spark, odd_dir, "messages")
    log.repartition(3).write.parquet(f"{tmp_path}/messages.parquet")
    stream = stream_table(spark, str(tmp_path), "messages")
    wait_for(
        start_file_sink(
            stream, f"{tmp_path}/copy", f"{tmp_path}/checkpoint", AVAILABLE_NOW
        )
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/copy")
    ) == collect_sorted_rows(log)


def test_ingest_processes_each_file_once_and_quarantines_malformed_lines(
    spark, tmp_path
):
    feed_dir = tmp_path / "feed"
    target_dir = str(tmp_path / "target")
    feed_dir.mkdir()
    # Synthetic, deliberately malformed input lines.
    malformed = ["", "[1]", '{"id": 3, "text": "cut', '{"id": 4}{"id": 5}']
    last_microsecond = "2024-01-01T23:59:59.999999"
    files = {
        "a.json": [
            json.dumps({"id": 2**60 + 1, "text": "a\nb", "ts": last_microsecond})
        ],
        "b.json": [
            *malformed,
            json.dumps({"id": 2, "text": "", "ts": "2024-01-01T23:00:00-02:00"}),
        ],
    }
    for name, lines in files.items():
        (feed_dir / name).write_text("\n".join(lines))
        wait_for(*ingest.start_ingest(spark, str(feed_dir), target_dir))

    ingested = (
        ingest.read_ingested(spark, target_dir)
        .orderBy("id")
        .select("id", "text", "ts", "day")
    )
    assert [tuple(row.values()) for row in ingested.toArrow().to_pylist()] == [
        (2, "", at(3600), "20240102"),
        (2**60 + 1, "a\nb", at(-0.000001), "20240101"),
    ]
    assert collect_sorted_rows(
        ingest.read_malformed_lines(spark, target_dir), "line"
    ) == [(line,) for line in malformed]
    posts = read_posts(spark, f"{target_dir}/posts", "parquet").drop("day")
    assert collect_sorted_rows(read_posts(spark, str(feed_dir))) == collect_sorted_rows(
        posts
    )


@pytest.mark.parametrize("keywords", [[], ["tea"], ['[a,"b"]\n', "café 川", "", "],"]])
def test_export_writes_single_json_array(spark, tmp_path, keywords):
    rows = [minute(0, "-1.2", 0, keyword) | {"weighted": None} for keyword in keywords]
    export_path = tmp_path / "current.json"
    export_path.write_text("an older export")
    export.export_snapshot(
        table(spark, "keyword_current", rows).repartition(7), str(export_path)
    )

    metrics = {"sentiment": -1.2, "weighted": None, "count": 0}
    expected = [{"keyword": keyword, **metrics} for keyword in sorted(keywords)]
    document = json.loads(export_path.read_text("utf-8"))
    assert sorted(document, key=lambda entry: entry["keyword"]) == expected
    assert collect_sorted_rows(export.read_snapshot(spark, str(export_path))) == [
        tuple(e.values()) for e in expected
    ]
