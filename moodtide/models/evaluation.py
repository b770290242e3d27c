"""Evaluate sentence models against human ratings and against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.scores import CLASSES, SCORE_PLACES, is_valid_class
from moodtide.operators.scoring import score_matrices, filter_succeeded


def rated_examples(rated_sentences: DataFrame, subset: str | None = None) -> DataFrame:
    """Return sentences with non-null text and a valid rating, renaming `rating` to `label`."""
    valid_sentences = rated_sentences.filter(
        F.isnotnull("text") & is_valid_class("rating")
    )
    if subset is not None:
        valid_sentences = valid_sentences.filter(F.col("subset") == subset)
    return valid_sentences.withColumnRenamed("rating", "label")


def confusion_table(results: DataFrame) -> DataFrame:
    """Return all 25 confusion matrix cells with `sentences` counts and row and column shares."""
    n_classes = len(CLASSES)
    cells = results.sparkSession.range(n_classes * n_classes, numPartitions=1).select(
        (F.col("id") / n_classes).cast("int"),
        (F.col("id") % n_classes).cast("int"),
        F.lit(0),
    )
    windows = {name: Window.partitionBy(name) for name in ("label", "predicted")}
    shares = {
        f"share_of_{name}": F.try_divide("sentences", F.sum("sentences").over(window))
        for name, window in windows.items()
    }
    return (
        results.select("label", "predicted", F.lit(1).alias("sentences"))
        .union(cells)
        .groupBy("label", "predicted")
        .agg(F.sum("sentences").alias("sentences"))
        .withColumns(shares)
    )


def agreement_by_keyword(results: DataFrame) -> DataFrame:
    """Compute the agreement rate, mean signed error and Cohen's `kappa` for each keyword."""

    def rate(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    label = F.col("label")
    predicted = F.col("predicted")
    observed = rate(label == predicted)
    expected = sum(rate(label == index) * rate(predicted == index) for index in CLASSES)
    return results.groupBy("keyword").agg(
        F.count("*").alias("sentences"),
        observed.alias("agreement"),
        F.avg(predicted - label).alias("mean_shift"),
        F.round(F.try_divide(observed - expected, 1 - expected), SCORE_PLACES).alias(
            "kappa"
        ),
    )


def accuracy(results: DataFrame) -> DataFrame:
    """Return one row with exact accuracy, within-one accuracy and the majority-class baseline."""
    abs_error = F.abs(F.col("predicted") - F.col("label"))
    correct_counts = {
        "accuracy": F.count_if(abs_error == 0),
        "within_one": F.count_if(abs_error <= 1),
        "commonest_class": F.greatest(
            *(F.count_if(F.col("label") == index) for index in CLASSES)
        ),
    }
    return results.agg(
        F.count("*").alias("sentences"),
        *(
            F.try_divide(count, F.count("*")).alias(name)
            for name, count in correct_counts.items()
        ),
    )


def correlation_with_predictions(
    scored_posts: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation between `weighted` scores and those of an external model.

    Returns one row with `pairs` and `correlation`. Each row of a post is paired with each of its
    valid predictions. Both sides are pre-aggregated by post, so duplicate keys do not cause join
    fan-out.
    """

    def sum_powers(df: DataFrame, key: str, prefix: str) -> DataFrame:
        sums = (
            F.sum(F.pow("weighted", power)).alias(f"{prefix}{power}")
            for power in range(3)
        )
        return (
            df.filter(F.isnotnull("weighted"))
            .groupBy(F.col(key).alias("id"))
            .agg(*sums)
        )

    def moment(x_power: int, y_power: int) -> Column:
        return F.sum(F.col(f"x{x_power}") * F.col(f"y{y_power}")) / n_pairs

    n_pairs = F.sum(F.col("x0") * F.col("y0"))
    covariance = moment(1, 1) - moment(1, 0) * moment(0, 1)
    var_product = (moment(2, 0) - moment(1, 0) ** 2) * (
        moment(0, 2) - moment(0, 1) ** 2
    )
    return (
        sum_powers(scored_posts, "id", "x")
        .join(
            sum_powers(filter_succeeded(score_matrices(predictions)), "post_id", "y"),
            "id",
        )
        .agg(
            n_pairs.cast("long").alias("pairs"),
            F.when(var_product > 0, covariance / F.sqrt(var_product)).alias(
                "correlation"
            ),
        )
    )
