"""Minute and hourly reports, and their pivot tables for charting."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators import reports
from moodtide.plans.inputs import COFFEE, TEA
from moodtide.sources.datasets import read_table
from moodtide.sources.store import register_history_view

CHART_KEYWORDS = MappingProxyType({"tea": TEA, "coffee": COFFEE})


def minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's minute series, newest first. Registers the history view `keywords`."""
    return reports.minute_series(_load_history_view(spark, data_dir))


def hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's hourly series, newest first. Registers the history view `keywords`."""
    return reports.hourly_series(_load_history_view(spark, data_dir))


def minute_pivot(
    spark: SparkSession, data_dir: str, keywords: Mapping[str, str] = CHART_KEYWORDS
) -> DataFrame:
    """Pivot the minute report into two score columns per charted keyword."""
    return reports.minute_chart(
        read_table(spark, data_dir, "keyword_history"), keywords
    )


def hourly_pivot(
    spark: SparkSession, data_dir: str, keywords: Mapping[str, str] = CHART_KEYWORDS
) -> DataFrame:
    """Pivot the hourly report into two score columns per charted keyword."""
    return reports.hourly_chart(
        read_table(spark, data_dir, "keyword_history"), keywords
    )


def _load_history_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_history_view(read_table(spark, data_dir, "keyword_history"))
