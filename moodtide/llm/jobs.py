"""Predefined jobs that each apply one operator to a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm import corpus, stages
from moodtide.llm.bpe import BpeCodec
from moodtide.llm.corpus import is_held_out, read_table
from moodtide.llm.dedup.groups import near_duplicate_groups
from moodtide.llm.licenses import scan_licenses
from moodtide.llm.pii import spans
from moodtide.llm.pii.candidates import CERTAIN_GENERATORS
from moodtide.llm.pii.examples import default_model
from moodtide.llm.pivot_search import PivotIndex, quantize
from moodtide.llm.texts import TOKEN_ID, TokenizerFile
from moodtide.llm.toxicity.lexicon import THRESHOLD
from moodtide.llm.warc import archives
from moodtide.operators.relational import with_column_no_pushdown
from moodtide.session import materialize, scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
VECTOR_SCALE = 256
QUERY_STRIDE = 50
N_NEIGHBOURS = 5


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and text."""
    codec = BpeCodec(TokenizerFile.read(WORD_TOKENIZER))
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        (F.length("coded.ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence mentions in each document, returning comma-separated labels."""
    matches = scan_licenses(read_table(spark, data_dir, "documents"))
    return matches.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, flagging the one to keep in each group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = corpus.train_toxic_lexicon(spark, data_dir).score("text")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and holdout flag."""
    prediction = corpus.train_language_filters(spark, data_dir).identify("text")
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top five other embeddings by integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(F.col("id") % QUERY_STRIDE == 0)
    neighbours = PivotIndex.build(vectors).search(
        queries, N_NEIGHBOURS, skip_own_id=True
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    return stages.pack_into_sequences(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, then read them back and resolve revisits."""
    archive_dir = scratch_folder(spark, "archives")
    archives.write_archives(
        archives.page_captures(read_table(spark, data_dir, "pages")), archive_dir
    )
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = archives.read_archives(spark, archive_dir).withColumns(payload_columns)
    headers = materialize(records.drop("payload", "http_headers"), "archive-headers")
    return archives.resolve_revisits(headers, inherit=list(payload_columns)).select(
        F.col("capture_id").alias("page_id"),
        *payload_columns,
        "record_type",
        F.col("original_id").alias("refers_to"),
    )


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked `is_certain`."""
    documents = read_table(spark, data_dir, "documents")
    annotated = with_column_no_pushdown(
        documents, "spans", spans.find_spans("text", default_model(spark))
    )
    certain_spans = F.filter("spans", lambda span: span["is_certain"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return annotated.select(
        "doc_id",
        *(count_spans(generator.kind) for generator in CERTAIN_GENERATORS),
        F.sha2(spans.format_spans(certain_spans), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )
