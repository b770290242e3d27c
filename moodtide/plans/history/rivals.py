"""Jobs that compare keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators import rivals
from moodtide.plans.inputs import COFFEE, TEA
from moodtide.sources.datasets import read_table


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's hourly rank and share of the total tracked volume."""
    return rivals.compute_volume_shares(read_table(spark, data_dir, "keyword_history"))


def keyword_head_to_head(
    spark: SparkSession, data_dir: str, first: str = TEA, second: str = COFFEE
) -> DataFrame:
    """Compare the hourly sentiment of two keywords and flag when the leader changes."""
    return rivals.compare_keyword_sentiment(
        read_table(spark, data_dir, "keyword_history"), first, second
    )


def keyword_correlation(
    spark: SparkSession, data_dir: str, base: str = TEA
) -> DataFrame:
    """Correlate each keyword's hourly sentiment with that of `base`."""
    return rivals.compute_correlations(
        read_table(spark, data_dir, "keyword_history"), base
    )
