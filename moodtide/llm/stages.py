"""Stages of the corpus pipeline.

Each stage takes the Spark session, the documents output by the previous stage, and the directory of
model training tables. All but the last preserve the input columns, including any extra ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm import corpus
from moodtide.llm.dedup.groups import drop_near_duplicates, near_duplicate_groups
from moodtide.llm.packing.pieces import tokenize_into_pieces
from moodtide.llm.packing.sequences import pack_pieces
from moodtide.llm.pii.examples import default_model
from moodtide.llm.pii.spans import find_spans, redact
from moodtide.llm.texts import TokenizerFile
from moodtide.llm.toxicity.lexicon import THRESHOLD

MIN_LANGUAGE_SCORE = 0.3
SEQUENCE_TOKENS = 1024
SEQUENCE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents scored as toxic. Null texts, empty texts and duplicate rows are kept."""
    return docs.filter(
        corpus.train_toxic_lexicon(spark, data_dir).score("text") < THRESHOLD
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove documents that are not in any of the corpus's languages.

    This drops null texts, texts without letters, and texts that score below `MIN_LANGUAGE_SCORE`
    for every language, where the score is the fraction of the text typical of that language. The
    `lang` column is neither read nor changed, and duplicate rows are all kept or all dropped.
    """
    prediction = corpus.train_language_filters(spark, data_dir).identify("text")
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest `doc_id` per near-duplicate group.

    Documents without words or without an id are not grouped and are always kept.
    """
    return drop_near_duplicates(docs, near_duplicate_groups(docs))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with masks such as `[EMAIL]` and recompute `n_chars`.

    No rows are dropped. A null text stays null and keeps its `n_chars`.
    """
    masked = docs.withColumn(
        "text", redact("text", find_spans("text", default_model(spark)))
    )
    return masked.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pack the tokens of all documents into training sequences and return one row per piece.

    Each row references its tokens by `doc_id`, `start` and `length` and includes their checksum, so
    the tokens themselves are never shuffled. A null or empty text yields only the end-of-document
    token, and duplicate rows are packed separately.
    """
    tokenizer = TokenizerFile.read(SEQUENCE_TOKENIZER)
    pieces = tokenize_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
