"""The sentence model interface used by the scoring jobs."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.operators.relational import with_column_no_pushdown


class SentenceModel(Protocol):
    def predict(self, df: DataFrame) -> DataFrame:
        """Add `matrices` and `error` to a DataFrame with `sentence_texts` (array of strings).

        `matrices` holds the five class probabilities of each sentence, in order. If the model
        fails on a row, `matrices` is null and `error` contains the error message.
        """


def with_matrices(df: DataFrame, matrices: Column) -> DataFrame:
    """Add `matrices` and a null `error` column for an expression-based model that cannot fail."""
    predictions = with_column_no_pushdown(df, "matrices", matrices)
    return predictions.withColumn("error", F.lit(None).cast("string"))
