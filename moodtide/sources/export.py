"""JSON exports of the current snapshot and job metrics for consumers outside Spark."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.operators.reports import snapshot_records
from moodtide.session import scratch_folder
from moodtide.sources.files import Location

logger = logging.getLogger(__name__)

SNAPSHOT_RECORD = schemas.record(
    keyword=schemas.STRING,
    sentiment=schemas.DOUBLE,
    weighted=schemas.DOUBLE,
    count=schemas.INT,
)


def export_snapshot(current: DataFrame, path: str) -> None:
    """Write a JSON array with one object per keyword; an empty table produces `[]`.

    The snapshot grows with the number of tracks, so it is never collected into driver memory.
    Executors write one comma-prefixed object per line. The part files are then concatenated
    between brackets, skipping the first comma.
    """
    spark = current.sparkSession
    record = F.to_json(F.struct(*SNAPSHOT_RECORD.names), {"ignoreNullFields": "false"})
    parts_dir = scratch_folder(spark, "export")
    snapshot_records(current).select(F.concat(F.lit(","), record)).write.text(parts_dir)
    Location(spark, path).concatenate("[", Location(spark, parts_dir), "]", skip=1)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Parse an exported snapshot. It has one object per line, so the file is splittable."""
    record = F.from_json(
        F.btrim("value", F.lit("[,]")), SNAPSHOT_RECORD, {"mode": "FAILFAST"}
    )
    lines = spark.read.text(path).filter(~F.col("value").isin("]", "[]"))
    return lines.select(record.alias("record")).select("record.*")


def report_metrics(metrics_df: DataFrame, path: str) -> dict[str, float | None]:
    """Log a single row of metrics, save it as a JSON object, and return it as a dict."""
    metrics = metrics_df.first().asDict()
    logger.info("%s: %s", path, metrics)
    Location(metrics_df.sparkSession, path).write_text(json.dumps(metrics))
    return metrics
