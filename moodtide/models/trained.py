"""A sentence model trained on labelled examples: multinomial logistic regression on words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.functions.columns import ColumnOrName
from moodtide.functions.scores import CLASS_NAMES, CLASSES
from moodtide.functions.text import TOKEN, clean
from moodtide.models.base import with_matrices
from moodtide.session import materialize

# Matches a word together with its preceding negation, if any.
TERM = rf"(?:(?:not|no|never|hardly|(?<=n['’])t) )?{TOKEN}"
CONTRAST_MARKER = " but "
# Number of hash buckets. Feature hashing drops no terms and keeps the model below 20 MB.
N_FEATURES = 2**18
# Reserved feature that never occurs in a sentence. Its row in the model holds the intercepts.
BIAS_FEATURE = ""
WEIGHTS_SCHEMA = schemas.record(
    feature=schemas.STRING, **dict.fromkeys(CLASS_NAMES, schemas.DOUBLE)
)


def terms(sentence: ColumnOrName) -> Column:
    """Extract a sentence's terms, suffixing those before the first "but" to keep them distinct."""

    def add_clause(previous_terms: Column, clause: Column) -> Column:
        marked_terms = F.transform(
            previous_terms, lambda term: F.concat(term, F.lit(CONTRAST_MARKER))
        )
        return F.array_union(marked_terms, F.regexp_extract_all(clause, F.lit(TERM), 0))

    clauses = F.split(F.lower(clean(sentence)), CONTRAST_MARKER, 2)
    return F.aggregate(clauses, F.array().cast("array<string>"), add_clause)


def features(sentence: ColumnOrName) -> Column:
    """Hash a sentence's `terms` into features. Shared by training and scoring."""
    return F.transform(
        terms(sentence), lambda term: F.hex(F.pmod(F.hash(term), N_FEATURES))
    )


class TrainedModel:
    """A `SentenceModel` backed by a weights table that follows `WEIGHTS_SCHEMA`.

    Training uses Spark ML. Scoring runs on Arrow batches of whole posts, because Spark ML would
    need one row per sentence and then a shuffle to regroup the sentences by post.
    """

    def __init__(self, weights: pa.Table) -> None:
        self._weights = weights

    @classmethod
    def fit(
        cls, examples: DataFrame, iterations: int = 30, penalty: float = 1.0
    ) -> TrainedModel:
        """Train on rows of `text` and class `label`. Duplicate rows increase the sample weight.

        `penalty` is the precision of a normal prior on the weights (L2 regularization), so its
        influence decreases as the training set grows.
        """
        weighted_examples = examples.groupBy("text", "label").agg(
            F.count("*").alias("weight")
        )
        # Add one blank example per class so the model has all five, even if the data lacks some.
        prior = examples.sparkSession.range(len(CLASSES), numPartitions=1).select(
            F.array(F.lit(BIAS_FEATURE)), F.col("id").cast("int"), F.lit(1)
        )
        training = weighted_examples.select(
            features("text").alias("terms"), "label", "weight"
        ).union(prior)
        training = materialize(training, "examples")
        total_weight = training.agg(F.sum("weight")).first()[0]
        # `vocabSize` covers every feature. Omitting unused ones only shortens the vectors.
        vectorizer = CountVectorizer(
            inputCol="terms", outputCol="features", vocabSize=N_FEATURES + 1
        )
        vectorizer_model = vectorizer.fit(training)
        lr_model = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            maxIter=iterations,
            regParam=penalty / total_weight,
            standardization=False,
        ).fit(vectorizer_model.transform(training))
        vocabulary = np.array(
            [*vectorizer_model.vocabulary, BIAS_FEATURE], dtype=object
        )
        weights = np.column_stack(
            [lr_model.coefficientMatrix.toArray(), lr_model.interceptVector]
        )
        keep_mask = np.append(vocabulary[:-1] != BIAS_FEATURE, True)
        return cls(
            pa.table(
                [vocabulary[keep_mask], *weights[:, keep_mask]],
                names=WEIGHTS_SCHEMA.names,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainedModel:
        weights = (
            spark.read.schema(WEIGHTS_SCHEMA)
            .parquet(path)
            .limit(N_FEATURES + 2)
            .toArrow()
        )
        if weights.num_rows > N_FEATURES + 1:
            raise ValueError(
                f"the model in {path} is not over {N_FEATURES} hashed features"
            )
        return cls(weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a Parquet table to `path`, which must not already exist."""
        spark.createDataFrame(self._weights).write.parquet(path)

    def predict(self, df: DataFrame) -> DataFrame:
        return with_matrices(
            df, self._matrices(F.transform("sentence_texts", features))
        )

    def classify(self, sentences: DataFrame) -> DataFrame:
        """Add class probabilities as `matrix`, treating each row's `text` as a single sentence."""
        return sentences.withColumn(
            "matrix", F.explode(self._matrices(F.array(features("text"))))
        )

    def _matrices(self, features_by_sentence: Column) -> Column:
        vocabulary = self._weights["feature"].combine_chunks()
        weights = np.column_stack([self._weights[name] for name in CLASS_NAMES])
        bias = weights[vocabulary.index(BIAS_FEATURE).as_py()]

        @F.arrow_udf("array<array<double>>")
        def predict_probabilities(posts: pa.Array) -> pa.Array:
            sentences = pc.list_flatten(posts)
            feature_indices = pc.index_in(pc.list_flatten(sentences), vocabulary)
            sentence_indices = pc.list_parent_indices(sentences).filter(
                feature_indices.is_valid()
            )
            logits = np.tile(bias, (len(sentences), 1))
            np.add.at(
                logits,
                sentence_indices.to_numpy(),
                weights[feature_indices.drop_null().to_numpy()],
            )
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            flat_probs = (exp_logits / exp_logits.sum(axis=1, keepdims=True)).ravel()
            matrices = pa.ListArray.from_arrays(
                np.arange(0, flat_probs.size + 1, len(bias)), flat_probs
            )
            end_offsets = np.cumsum(pc.list_value_length(posts).fill_null(0))
            return pa.ListArray.from_arrays(
                np.append(0, end_offsets), matrices, mask=posts.is_null()
            )

        return predict_probabilities(features_by_sentence)
