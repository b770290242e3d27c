"""Jobs that initialize and query the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.functions.clock import epoch_seconds
from moodtide.operators.reports import snapshot_records
from moodtide.plans.inputs import TEA, create_seeded_store
from moodtide.session import scratch_folder
from moodtide.sources import export, maintenance
from moodtide.sources.datasets import read_table
from moodtide.sources.store import register_views

STORED_TABLES = ("keyword_history", "keyword_current", "post_archive")

ARCHIVE_COVERAGE_SQL = """
    WITH volumes AS (
        SELECT keyword, day, count AS counted, 0 AS archived FROM keywords
        UNION ALL
        SELECT keyword, day, 0, 1 FROM archived_posts WHERE keyword IS NOT NULL
    ),
    days AS (
        SELECT keyword, day, sum(counted) AS counted, sum(archived) AS archived
        FROM volumes
        GROUP BY keyword, day
    )
    SELECT days.*, current_keywords.keyword IS NOT NULL AS in_current
    FROM days LEFT JOIN current_keywords ON days.keyword = current_keywords.keyword
"""


def store_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the three tables, rerun store creation, and return the catalog entries."""
    return create_seeded_store(spark, data_dir, *STORED_TABLES).create().describe()


def sql_over_views(
    spark: SparkSession, data_dir: str, statement: str = ARCHIVE_COVERAGE_SQL
) -> DataFrame:
    """Run SQL over the three tables. The default query compares counted and archived volumes."""
    register_views(*(read_table(spark, data_dir, name) for name in STORED_TABLES))
    return spark.sql(statement)


def history_range_scan(
    spark: SparkSession,
    data_dir: str,
    keyword: str = TEA,
    start: str = "2024-02-24 12:00:00",
    end: str = "2024-02-26 12:00:00",
) -> DataFrame:
    """Load the history, then scan one keyword's time range with day partition pruning."""
    history = create_seeded_store(spark, data_dir, "keyword_history").history
    return maintenance.scan_keyword_range(
        history, keyword, epoch_seconds(start), epoch_seconds(end)
    )


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full current table in its client-facing format."""
    return snapshot_records(read_table(spark, data_dir, "keyword_current"))


def current_json_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the current table as a JSON array and read the file back."""
    output_path = output or f"{scratch_folder(spark, 'snapshot')}/current.json"
    export.export_snapshot(read_table(spark, data_dir, "keyword_current"), output_path)
    return export.read_snapshot(spark, output_path)
