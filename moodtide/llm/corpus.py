"""Table schemas, models and settings shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.language import LanguageFilters
from moodtide.llm.toxicity.learning import learn_lexicon
from moodtide.llm.toxicity.lexicon import ToxicLexicon

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Check whether `doc_id` is in the holdout set, the third of the corpus no model trains on."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxic_lexicon(spark: SparkSession, data_dir: str) -> ToxicLexicon:
    """Train the toxicity lexicon on the labels in the training split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def train_language_filters(spark: SparkSession, data_dir: str) -> LanguageFilters:
    """Train the language filters on the documents in the training split."""
    return LanguageFilters.fit(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )
