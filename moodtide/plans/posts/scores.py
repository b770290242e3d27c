"""Sentiment scoring jobs for sentences, posts and tracks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.scores import SCORES
from moodtide.models.base import SentenceModel
from moodtide.models.custom import PythonModel, load_word_votes
from moodtide.operators import opinion, scoring
from moodtide.operators.posts import filter_eligible_posts
from moodtide.plans.inputs import read_lexicon_model, read_tree_model
from moodtide.session import save, scratch_folder
from moodtide.sources.datasets import read_table
from moodtide.sources.files import Location


def sentence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class and five probabilities for each sentence in the original English posts."""
    posts = filter_eligible_posts(read_table(spark, data_dir, "posts"))
    return scoring.score_sentences(posts, read_lexicon_model(spark, data_dir))


def parse_tree_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `sentence_scores` with the tree model, which classifies each sentence's parse tree."""
    posts = filter_eligible_posts(read_table(spark, data_dir, "posts"))
    return scoring.score_sentences(posts, read_tree_model(spark, data_dir))


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the scoring service's output for the feed in a single batch pass."""
    scored = scoring.filter_succeeded(
        scoring.score_posts(*_read_scoring_inputs(spark, data_dir))
    )
    return scored.select(
        "id",
        "keyword",
        "ts",
        F.array_join("tags", ",").alias("tags"),
        *SCORES,
        F.array_join(F.col("sentences.index").cast("array<string>"), ",").alias(
            "classes"
        ),
    )


def post_scores_without_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each original English post's scores before and after stripping mentions."""
    posts = filter_eligible_posts(read_table(spark, data_dir, "posts"))
    return scoring.compare_mention_stripping(posts, read_lexicon_model(spark, data_dir))


def post_scores_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate an external model's predictions and convert them to the two scores."""
    scored = scoring.score_matrices(read_table(spark, data_dir, "post_predictions"))
    classes = F.array_join(F.col("classes").cast("array<string>"), ",")
    return scored.select(
        "post_id", "scored_at", "status", classes.alias("classes"), *SCORES
    )


def custom_model_scoring(
    spark: SparkSession,
    data_dir: str,
    model: SentenceModel | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score the original English posts with a custom model, by default a small Python example.

    The output is partitioned by `status`, so failed posts and their errors are stored separately.
    """
    posts = filter_eligible_posts(read_table(spark, data_dir, "posts")).select(
        "id", "text"
    )
    scored = scoring.score_texts(posts, model or _build_example_model(spark, data_dir))
    failed_text = F.when(F.col("status") != scoring.OK, F.col("text")).alias("text")
    results = scored.select("id", "status", *SCORES, "error", failed_text)
    stored = save(results, output or scratch_folder(spark, "custom-scores"), "status")
    return stored.drop("error", "text")


def author_balanced_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's sentiment with authors weighted equally, regardless of post count."""
    return opinion.compute_author_balanced_sentiment(
        *_read_scoring_inputs(spark, data_dir)
    )


def sampled_sentiment_estimate(
    spark: SparkSession, data_dir: str, sample_size: int = 400
) -> DataFrame:
    """Estimate each track's mean score by scoring only a reproducible random sample."""
    return opinion.compute_sampled_sentiment(
        *_read_scoring_inputs(spark, data_dir), sample_size
    )


def _read_scoring_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, SentenceModel]:
    posts, tracks = (read_table(spark, data_dir, name) for name in ("posts", "tracks"))
    return posts, tracks, read_lexicon_model(spark, data_dir)


def _build_example_model(spark: SparkSession, data_dir: str) -> PythonModel:
    """Build a model whose tasks load weights from shared storage, so the lexicon can be any size."""
    lexicon_dir = Location(spark, scratch_folder(spark, "lexicon"))
    read_table(spark, data_dir, "lexicon").write.parquet(lexicon_dir.path)
    return PythonModel(partial(load_word_votes, lexicon_dir.uri()))
