"""Lexicon-based model: sum a sentence's word weights and map the total to class probabilities."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.scores import NEUTRAL, SCORE_LIMIT
from moodtide.functions.text import digest, tokens
from moodtide.models.base import with_matrices
from moodtide.operators.relational import skew_join, with_column_no_pushdown

TOTALS = range(-SCORE_LIMIT, SCORE_LIMIT + 1)
MAX_INLINE_WORDS = 10_000


def collect_small_lexicon(
    lexicon: DataFrame, max_words: int = MAX_INLINE_WORDS
) -> dict[str, int] | None:
    """Collect a word-to-weight dict, or return None if the table exceeds `max_words` rows."""
    rows = lexicon.select("word", "weight").take(max_words + 1)
    return dict(rows) if len(rows) <= max_words else None


class Lexicon:
    """Integer word weights, backed by a table with `word` and `weight` columns.

    A lexicon of up to `max_inline_words` words is inlined into the column expression, so scoring
    needs no shuffle or Python UDF. A larger table is joined with the tokens instead.
    """

    def __init__(
        self, table: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
    ) -> None:
        self._table = table
        self._weights = collect_small_lexicon(table, max_inline_words)

    def with_classes(self, df: DataFrame) -> DataFrame:
        """Add `classes`: for each of `sentence_texts`, the clamped sum of word weights plus 2."""
        if self._weights is None:
            return self._with_joined_classes(df)
        return df.withColumn(
            "classes", F.transform("sentence_texts", self._inline_class)
        )

    def with_class(self, df: DataFrame) -> DataFrame:
        """Add the `predicted` class, treating each row's `text` as a single sentence."""
        classified = self.with_classes(df.withColumn("sentence_texts", F.array("text")))
        return with_column_no_pushdown(
            classified, "predicted", F.get("classes", 0)
        ).select(*df.columns, "predicted")

    def _inline_class(self, sentence: Column) -> Column:
        words_by_weight = defaultdict(list)
        for word, weight in sorted(self._weights.items()):
            if weight:
                words_by_weight[weight].append(word)

        def add_token_weight(total: Column, token: Column) -> Column:
            # `isin` is a hash lookup, whereas a map literal needs a linear scan.
            sums = (
                F.when(token.isin(words), total + w)
                for w, words in words_by_weight.items()
            )
            return F.coalesce(*sums, total)

        return _total_to_class(
            F.aggregate(tokens(sentence), F.lit(0), add_token_weight)
        )

    def _with_joined_classes(self, df: DataFrame) -> DataFrame:
        """Add `classes` via joins, keyed on a hash of the sentences to score duplicates once."""
        keyed = with_column_no_pushdown(
            df, "_post", digest(F.to_json("sentence_texts"))
        )
        words = (
            keyed.select("_post", "sentence_texts")
            .distinct()
            .select("_post", F.posexplode("sentence_texts").alias("position", "text"))
            .select("_post", "position", F.explode(tokens("text")).alias("word"))
        )
        totals = (
            skew_join(words, self._table, ["word"])
            .groupBy("_post", "position")
            .agg(F.sum("weight").alias("total"))
            .groupBy("_post")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("position", "total"))).alias(
                    "_totals"
                )
            )
        )
        classes = F.transform(
            "sentence_texts",
            lambda _, position: _total_to_class(
                F.coalesce(F.col("_totals")[position], F.lit(0))
            ),
        )
        return skew_join(keyed, totals, ["_post"], "left").select(
            *df.columns, classes.alias("classes")
        )


def _total_to_class(total: Column) -> Column:
    clamped = F.greatest(F.lit(TOTALS[0]), F.least(F.lit(TOTALS[-1]), total))
    return (clamped + NEUTRAL).cast("int")


class LexiconModel:
    """A `SentenceModel` built from a lexicon and a lookup table with one `matrix` per `total`."""

    def __init__(self, lexicon: Lexicon, class_probabilities: DataFrame) -> None:
        rows = sorted(
            class_probabilities.select("total", "matrix").take(len(TOTALS) + 1)
        )
        if [total for total, _ in rows] != list(TOTALS):
            raise ValueError(
                "class probabilities need exactly one row for each total from -2 to 2"
            )
        self._lexicon = lexicon
        self._matrices = [matrix for _, matrix in rows]

    def predict(self, df: DataFrame) -> DataFrame:
        matrices = F.transform(
            "classes", lambda index: F.get(F.lit(self._matrices), index)
        )
        return with_matrices(self._lexicon.with_classes(df), matrices).drop("classes")
