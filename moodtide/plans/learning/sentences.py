"""Evaluate the lexicon model and train improved sentence models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.clock import epoch_seconds
from moodtide.functions.scores import SCORES, predicted_class, probability_columns
from moodtide.functions.text import clean
from moodtide.models import evaluation
from moodtide.models.trained import TrainedModel
from moodtide.models.word_weights import learn_word_weights
from moodtide.operators.messages import get_labeled_sentences
from moodtide.operators.posts import filter_eligible_posts
from moodtide.operators.scoring import score_texts
from moodtide.plans.inputs import read_lexicon
from moodtide.session import save, scratch_folder
from moodtide.sources.datasets import read_table
from moodtide.sources.export import report_metrics


def lexicon_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon model's confusion matrix against human ratings."""
    examples = _read_rated_examples(spark, data_dir).withColumn("text", clean("text"))
    confusion_matrix = evaluation.confusion_table(
        read_lexicon(spark, data_dir).with_class(examples)
    )
    return confusion_matrix.withColumnsRenamed(
        {"label": "rating", "share_of_label": "share_of_rating"}
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between lexicon predictions and published classes, per keyword."""
    published = _read_published_examples(spark, data_dir)
    return evaluation.agreement_by_keyword(
        read_lexicon(spark, data_dir).with_class(published)
    )


def train_sentence_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on the ratings' `train` split and return predictions for the `test` split."""
    output = output or scratch_folder(spark, "sentence-model")
    train_df, test_df = (
        _read_rated_examples(spark, data_dir, split) for split in ("train", "test")
    )
    return _train_and_test(train_df, test_df, output).select(
        "sentence_id",
        F.col("label").alias("rating"),
        F.col("predicted").alias("index"),
        *probability_columns("matrix"),
    )


def distill_sentence_model(
    spark: SparkSession,
    data_dir: str,
    train_until: str = "2024-02-29 22:00:00",
    output: str | None = None,
) -> DataFrame:
    """Train a lightweight model on classes published before `train_until` and test on the rest."""
    output = output or scratch_folder(spark, "distilled-model")
    sentences = _read_published_examples(spark, data_dir)
    is_train = F.col("ts") < F.timestamp_seconds(F.lit(epoch_seconds(train_until)))
    results = _train_and_test(
        sentences.filter(is_train), sentences.filter(~is_train), output
    )
    return results.select(
        "shard",
        "shard_offset",
        "position",
        F.col("label").alias("published"),
        "predicted",
    )


def learned_post_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on the ratings, save and reload it, then score the original English posts."""
    output = output or scratch_folder(spark, "learned-scores")
    TrainedModel.fit(_read_rated_examples(spark, data_dir, "train")).save(
        spark, f"{output}/model"
    )
    posts = filter_eligible_posts(read_table(spark, data_dir, "posts"))
    scored = score_texts(posts, TrainedModel.load(spark, f"{output}/model"))
    scores = scored.select("id", F.size("matrices").alias("sentence_count"), *SCORES)
    scores = save(scores, f"{output}/scores")
    external_predictions = read_table(spark, data_dir, "post_predictions")
    correlation = evaluation.correlation_with_predictions(scores, external_predictions)
    report_metrics(correlation, f"{output}/figures.json")
    return scores


def learn_lexicon(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn word weights from the ratings and save them alongside the current lexicon weights."""
    lexicon = read_table(spark, data_dir, "lexicon").withColumnRenamed(
        "weight", "lexicon_weight"
    )
    learned = learn_word_weights(_read_rated_examples(spark, data_dir, "train")).join(
        lexicon, "word", "left"
    )
    weights = learned.select("word", "sentences", "lexicon_weight", "weight")
    return save(weights, output or scratch_folder(spark, "learned-lexicon"))


def _train_and_test(train_df: DataFrame, test_df: DataFrame, output: str) -> DataFrame:
    model = TrainedModel.fit(train_df)
    model.save(train_df.sparkSession, f"{output}/model")
    results = model.classify(test_df).withColumn("predicted", predicted_class("matrix"))
    results = save(results, f"{output}/results")
    report_metrics(evaluation.accuracy(results), f"{output}/figures.json")
    return results


def _read_rated_examples(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    return evaluation.rated_examples(
        read_table(spark, data_dir, "rated_sentences"), split
    )


def _read_published_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    sentences = get_labeled_sentences(read_table(spark, data_dir, "messages"))
    return sentences.withColumnRenamed("index", "label")
