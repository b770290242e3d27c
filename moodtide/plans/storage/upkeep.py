"""Backfill, retention and repair jobs. Each uses a new store seeded from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions import clock
from moodtide.functions.scores import SCORES
from moodtide.operators import archive, reports
from moodtide.operators.relational import collect_min_max
from moodtide.plans.inputs import create_seeded_store, read_lexicon_model
from moodtide.session import materialize
from moodtide.sources import maintenance
from moodtide.sources.datasets import read_table
from moodtide.sources.store import HOURS_VIEW, Store


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from the message log and return each row with its change type."""
    store = create_seeded_store(spark, data_dir, "keyword_history")
    version = maintenance.backfill_history(
        store, read_table(spark, data_dir, "messages")
    )
    return store.history.read_changes(version)


def archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive from the message log and return each row with its change type."""
    store = create_seeded_store(spark, data_dir, "post_archive")
    version = maintenance.backfill_archive(
        store, read_table(spark, data_dir, "messages")
    )
    return store.archive.read_changes(version)


def snapshot_rebuild(
    spark: SparkSession, data_dir: str, as_of: int | None = None
) -> DataFrame:
    """Rebuild the current table from the history's latest minute, or the one ending at `as_of`."""
    store = Store.scratch(spark)
    history = read_table(spark, data_dir, "keyword_history")
    if as_of is None:
        _, as_of = collect_min_max(history, "timestamp") or (0, 0)
    store.current.replace(reports.snapshot(history, as_of))
    return store.current.read().withColumn("as_of", F.lit(as_of).cast("long"))


def hourly_incremental_refresh(
    spark: SparkSession, data_dir: str, built_until: str = "2024-02-27 19:30:00"
) -> DataFrame:
    """Build the hourly report as of `built_until`, then incrementally apply the later rows."""
    history = read_table(spark, data_dir, "keyword_history")
    is_new = F.col("timestamp") > clock.epoch_seconds(built_until)
    store = Store.scratch(spark)
    store.history.load(history.filter(~is_new))
    report = maintenance.build_hourly_report(store)
    version = maintenance.refresh_hourly_report(store, history.filter(is_new))
    return (
        report.read_changes(version)
        .replace("replaced", "updated", "change")
        .select(
            "keyword",
            clock.hour_key("hour").alias("datetime"),
            "count",
            *SCORES,
            "change",
        )
    )


def history_downsample(
    spark: SparkSession, data_dir: str, minute_days: int = 2
) -> DataFrame:
    """Downsample the history to hourly rows, except for its latest `minute_days` days."""
    store = create_seeded_store(spark, data_dir, "keyword_history")
    maintenance.downsample(store, minute_days)
    return maintenance.read_both_grains(store)


def hourly_report_after_retention(
    spark: SparkSession, data_dir: str, backfill_every: int = 7 * clock.MINUTE
) -> DataFrame:
    """Downsample the history, backfill every seventh minute (by default), and downsample again.

    Returns the store's hourly report, with each row's count before the backfill.
    """
    history = read_table(spark, data_dir, "keyword_history")
    is_backfilled = F.col("timestamp") % backfill_every == 0
    store = Store.scratch(spark)
    store.history.load(history.filter(~is_backfilled))
    maintenance.downsample(store)
    counts = store.hourly_report().selectExpr(
        "keyword", "datetime", "count AS count_before"
    )
    counts_before = materialize(counts, "counts-before")
    store.history.load(history.filter(is_backfilled))
    maintenance.downsample(store)
    report = store.sql(f"SELECT * FROM {HOURS_VIEW}").join(
        counts_before, ["keyword", "datetime"], "left"
    )
    return report.orderBy(F.desc("datetime"), "keyword")


def archive_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-delete posts withdrawn by their authors from the archive's files."""
    store = create_seeded_store(spark, data_dir, "post_archive")
    maintenance.erase_posts(store, read_table(spark, data_dir, "deletion_notices"))
    return store.archive.read()


def archive_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the archived posts and load the results into a new store's history."""
    archived_posts = read_table(spark, data_dir, "post_archive")
    history = Store.scratch(spark).history
    history.load(archive.rescore(archived_posts, read_lexicon_model(spark, data_dir)))
    return history.read()


def archive_track_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived posts matching the current tracks, regardless of their stored keyword."""
    tracks = read_table(spark, data_dir, "tracks")
    return archive.search_tracks(read_table(spark, data_dir, "post_archive"), tracks)
