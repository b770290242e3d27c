"""Turn raw documents into packed training sequences.

The stages drop toxic documents, unknown languages and near duplicates, mask PII, and pack the
remaining documents. Each stage's output is written as Parquet under `spark.checkpoint.dir` and
read back, so losing an executor never forces an earlier stage to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.llm import stages
from moodtide.llm.corpus import read_table
from moodtide.session import materialize

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("language_id", stages.keep_known_languages),
    ("near_dedup", stages.keep_one_of_each_group),
    ("pii", stages.mask_personal_data),
    ("packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir` and return the final output."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
