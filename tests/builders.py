"""Helpers for building test data. All times are UTC."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from moodtide.functions import clock
from moodtide.models.lexicon import MAX_INLINE_WORDS, Lexicon, LexiconModel
from moodtide.sources.datasets import TABLE_SCHEMAS
from moodtide.sources.store import Store

MIDNIGHT = clock.epoch_seconds("2024-01-02 00:00:00")

WEIGHTS = {"great": 2, "good": 1, "open": 0, "bad": -1, "awful": -2}
# Deliberately asymmetric, so that swapped scores or reversed classes fail a test.
MATRICES = {
    -2: [0.60, 0.20, 0.10, 0.05, 0.05],
    -1: [0.15, 0.55, 0.15, 0.10, 0.05],
    0: [0.05, 0.10, 0.50, 0.25, 0.10],
    1: [0.05, 0.10, 0.15, 0.50, 0.20],
    2: [0.02, 0.03, 0.10, 0.15, 0.70],
}
MODEL_TABLES = {
    "lexicon": [{"word": word, "weight": weight} for word, weight in WEIGHTS.items()],
    "class_probabilities": [
        {"total": total, "matrix": p} for total, p in MATRICES.items()
    ],
    "model_words": [
        {"word": word, "tag": "ADJ" if word in WEIGHTS else "N", "lemma": word}
        for word in (*WEIGHTS, "*")
    ],
    "model_rules": [
        {"priority": priority, "left_tag": left, "right_tag": "N", "parent_tag": "P"}
        for priority, left in enumerate(("ADJ", "N"))
    ],
    "model_vectors": [
        {"lemma": word, "vector": [WEIGHTS.get(word, 0.1)]} for word in (*WEIGHTS, "*")
    ],
    "model_units": [
        {"unit": 0, "bias": 0.1, "linear": [0.7, 0.4], "tensor": [[0, 0.3], [0.1, 0]]}
    ],
    "model_classes": [
        {"index": n, "bias": n % 3 / 4, "linear": [n - 2]} for n in range(5)
    ],
}

_offsets = count()


def at(seconds: float | None, origin: int = MIDNIGHT) -> datetime | None:
    """Return the UTC datetime `seconds` after `origin`."""
    return (
        None
        if seconds is None
        else datetime.fromtimestamp(origin + seconds, timezone.utc)
    )


def post(
    post_id: int, text: str | None, seconds: float = 0, **overrides: object
) -> dict:
    row = {
        "id": post_id,
        "text": text,
        "lang": "en",
        "is_retweet": False,
        "hashtags": None,
    }
    return {**row, "ts": at(seconds), "author_id": 1, **overrides}


def raw_message(
    key: object, value: str | None, seconds: float | None = 0, delay: float = 1
) -> dict:
    return {
        "key": None if key is None else str(key),
        "value": value,
        "ts": at(seconds),
        "arrived_at": at((seconds or 0) + delay),
        "shard": 0,
        "shard_offset": next(_offsets),
    }


def message(
    key: object,
    seconds: float | None,
    score: object = 0.0,
    delay: float = 1,
    **overrides: object,
) -> dict:
    payload = {
        "keyword": "tea",
        "text": f"post {key}",
        "sentiment": score,
        "weighted": score,
    }
    return raw_message(key, json.dumps(payload | overrides), seconds, delay)


def minute(
    minute_offset: int, score: str | None = "0", volume: int = 1, keyword: str = "tea"
) -> dict:
    """Build a history row `minute_offset` minutes after midnight."""
    timestamp = MIDNIGHT + minute_offset * clock.MINUTE
    mean = None if score is None else Decimal(score)
    row = {
        "keyword": keyword,
        "day": clock.day_key_from_seconds(timestamp),
        "timestamp": timestamp,
    }
    return {**row, "sentiment": mean, "weighted": mean, "count": volume}


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the input table `name`."""
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write the input tables and the test model as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        rows = {**MODEL_TABLES, **tables}.get(name, [])
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def lexicon_model(
    spark: SparkSession, max_inline_words: int = MAX_INLINE_WORDS
) -> LexiconModel:
    table_names = "lexicon", "class_probabilities"
    lexicon_df, probabilities_df = (
        table(spark, name, MODEL_TABLES[name]) for name in table_names
    )
    return LexiconModel(Lexicon(lexicon_df, max_inline_words), probabilities_df)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and decimals converted to strings."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in selected_df.orderBy(
            *(f"`{name}`" for name in selected_df.columns)
        ).collect()
    ]


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def data_files(location: str, day: str = "*") -> set[Path]:
    return set(local_path(location).glob(f"day={day}/*/*.parquet"))


def dump_store_contents(store: Store) -> str:
    """Return the contents of every Parquet file under the store's root as a single string."""
    files = local_path(store.root).rglob("*.parquet")
    return str([pq.ParquetFile(file).read().to_pylist() for file in files])


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )
