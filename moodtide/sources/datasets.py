"""Readers for input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide import schemas

TABLE_SCHEMAS = {
    "posts": schemas.POST,
    "tracks": schemas.TRACK,
    "messages": schemas.MESSAGE,
    "post_predictions": schemas.PREDICTION,
    "keyword_history": schemas.HISTORY,
    "keyword_current": schemas.CURRENT,
    "post_archive": schemas.ARCHIVE,
    "deletion_notices": schemas.DELETION_NOTICE,
    "rated_sentences": schemas.RATED_SENTENCE,
    "lexicon": schemas.LEXICON,
    "class_probabilities": schemas.CLASS_PROBABILITIES,
    **{
        f"model_{component}": schema for component, schema in schemas.TREE_MODEL.items()
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    # The file stream source rejects a single file path, but accepts a glob matching only that file.
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
