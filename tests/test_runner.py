from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from moodtide.streaming import ingest
from moodtide.streaming.runner import Schedule, start_foreach_batch, wait_for


@pytest.mark.parametrize(("tasks", "rows_per_task"), [(None, [12]), (3, [4, 4, 4])])
def test_single_file_batch_is_repartitioned_across_tasks(
    spark, tmp_path, tasks, rows_per_task
):
    spark.range(12, numPartitions=1).write.parquet(input_dir := str(tmp_path / "rows"))
    partition_sizes = []

    def record_partition_sizes(batch, _):
        partition_sizes.extend(
            n for _, n in batch.groupBy(F.spark_partition_id()).count().collect()
        )

    stream = spark.readStream.schema("id long").parquet(input_dir)
    wait_for(
        start_foreach_batch(
            stream,
            record_partition_sizes,
            str(tmp_path / "progress"),
            Schedule(tasks=tasks),
        )
    )
    assert partition_sizes == rows_per_task


def test_single_feed_file_is_ingested_by_multiple_tasks(spark, tmp_path):
    posts = [
        json.dumps({"id": post_id, "ts": "2024-01-01T09:30:00Z"})
        for post_id in range(11)
    ]
    (feed_dir := tmp_path / "feed").mkdir()
    (feed_dir / "posts.json").write_text("\n".join([*posts, "{"]))
    target_dir = str(tmp_path / "target")
    wait_for(*ingest.start_ingest(spark, str(feed_dir), target_dir, Schedule(tasks=3)))

    ingested = ingest.read_ingested(spark, target_dir)
    assert sorted(row.id for row in ingested.collect()) == list(range(11))
    assert len(ingested.inputFiles()) == 3
    (malformed,) = ingest.read_malformed_lines(spark, target_dir).collect()
    assert malformed.line == "{" and malformed.file.endswith("/feed/posts.json")
