"""Clustering and forecasting of keyword volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.models import forecast
from moodtide.models.rhythms import cluster_rhythms
from moodtide.session import save, scratch_folder
from moodtide.sources.datasets import read_table
from moodtide.sources.export import report_metrics


def keyword_rhythm_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group keywords into four clusters by daily activity profile and save the centroids."""
    clustering = cluster_rhythms(read_table(spark, data_dir, "keyword_history"))
    save(clustering.clusters, output or scratch_folder(spark, "rhythm-clusters"))
    return clustering.keywords


def volume_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the volume forecast on the last day of the history and report error metrics."""
    output = output or scratch_folder(spark, "volume-forecast")
    results = forecast.backtest(read_table(spark, data_dir, "keyword_history"))
    results = save(results, f"{output}/results")
    report_metrics(forecast.sum_absolute_errors(results), f"{output}/figures.json")
    return results
