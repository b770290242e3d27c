"""Learn a lexicon from labelled sentences using ridge regression on word counts.

The vocabulary stays distributed, one row per word, and the weights are solved by the conjugate
gradient method. A direct solve for the most frequent words serves as the preconditioner; without
it, correlated words such as "turned out" would need hundreds of passes over the sentences instead
of a few.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.scores import NEUTRAL
from moodtide.functions.text import tokens
from moodtide.operators.relational import skew_join
from moodtide.session import materialize

# The co-occurrence matrix for this many words takes at most 128 MB.
COMMON_WORDS = 4096
MAX_BROADCAST_WORDS = 500_000
MAX_ITERATIONS = 1000

Preconditioner = Callable[[DataFrame], DataFrame]


def learn_word_weights(
    examples: DataFrame,
    min_sentences: int = 5,
    penalty: float = 10.0,
    tolerance: float = 0.01,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Fit a `weight` for every `word` whose `sentences` count is at least `min_sentences`.

    Each sentence's summed weights are fitted to `label - NEUTRAL` by least squares, with L2
    regularization of strength `penalty`. Every weight is within `tolerance` of the optimum.
    """
    texts = examples.groupBy("text").agg(
        F.count("*").alias("copies"), F.sum(F.col("label") - NEUTRAL).alias("worth")
    )
    sentence_id = F.monotonically_increasing_id().alias("sentence")
    sentences = materialize(
        texts.select(sentence_id, tokens("text").alias("words"), "copies", "worth"),
        "rated-words",
    )
    vocabulary = _build_vocabulary(sentences).filter(
        F.col("sentences") >= min_sentences
    )
    vocabulary = materialize(vocabulary, "vocabulary")
    precondition = _build_preconditioner(sentences, vocabulary, penalty, common_words)
    matvec = partial(
        _with_matvec_product,
        sentences,
        penalty,
        vocabulary.count() <= MAX_BROADCAST_WORDS,
    )
    # Every eigenvalue of the system matrix is at least `penalty`, so the residual bounds the error.
    solution = _conjugate_gradients(
        vocabulary, matvec, precondition, penalty * tolerance
    )
    return solution.select("word", "sentences", "weight")


def _conjugate_gradients(
    vocabulary: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    precondition: Preconditioner,
    max_residual: float,
) -> DataFrame:
    weight, residual, direction = map(F.col, ("weight", "residual", "direction"))
    state = vocabulary.withColumns({"weight": F.lit(0.0), "direction": F.lit(0.0)})
    previous_rho = math.inf
    for _ in range(MAX_ITERATIONS):
        if _dot(state, "residual", "residual") <= max_residual**2:
            return state
        preconditioned = precondition(state)
        rho = _dot(preconditioned, "residual", "correction")
        next_direction = F.col("correction") + rho / previous_rho * direction
        state = preconditioned.withColumn("direction", next_direction).drop(
            "correction"
        )
        state = materialize(matvec(state), "word-weights")
        alpha = rho / _dot(state, "direction", "effect")
        updates = {
            "weight": weight + alpha * direction,
            "residual": residual - alpha * F.col("effect"),
        }
        state = state.withColumns(updates).drop("effect")
        previous_rho = rho
    raise RuntimeError(f"the word weights did not settle in {MAX_ITERATIONS} passes")


def _dot(state: DataFrame, left_column: str, right_column: str) -> float:
    return state.agg(F.sum(F.col(left_column) * F.col(right_column))).first()[0] or 0.0


def _build_vocabulary(sentences: DataFrame) -> DataFrame:
    """Return each word with its `sentences` count and its initial `residual` at zero weights."""
    word_counts = sentences.select(
        F.explode(F.array_distinct("words")).alias("word"), "copies"
    )
    word_targets = sentences.select(
        F.explode("words").alias("word"), F.col("worth").cast("double")
    )
    return (
        word_counts.unionByName(word_targets, allowMissingColumns=True)
        .groupBy("word")
        .agg(F.sum("copies").alias("sentences"), F.sum("worth").alias("residual"))
    )


def _with_matvec_product(
    sentences: DataFrame, penalty: float, use_broadcast: bool, state: DataFrame
) -> DataFrame:
    """Add `effect`, the product of the regularized Gram matrix and the `direction` vector."""
    occurrences = sentences.select(
        "sentence", "copies", F.explode("words").alias("word")
    )
    directions = state.select("word", "direction")
    gram_product = (
        skew_join(
            occurrences,
            F.broadcast(directions) if use_broadcast else directions,
            ["word"],
        )
        .groupBy("sentence")
        .agg(
            F.sum(F.col("direction") * F.col("copies")).alias("shift"),
            F.collect_list("word").alias("words"),
        )
        .select(F.explode("words").alias("word"), "shift")
        .groupBy("word")
        .agg(F.sum("shift").alias("effect"))
    )
    return state.join(gram_product, "word").withColumn(
        "effect", F.col("effect") + penalty * F.col("direction")
    )


def _build_preconditioner(
    sentences: DataFrame, vocabulary: DataFrame, penalty: float, block_size: int
) -> Preconditioner:
    """Return a function that adds `correction`, the preconditioned `residual`.

    The `block_size` most frequent words are solved as one dense block. All other words use a
    diagonal approximation.
    """
    top_words = (
        vocabulary.orderBy(F.desc("sentences"), "word")
        .limit(block_size)
        .select("word")
        .toArrow()
    )
    words = top_words["word"].combine_chunks()
    top_words_df = F.broadcast(sentences.sparkSession.createDataFrame(top_words))
    system_matrix = _cooccurrence_matrix(sentences, words)
    system_matrix[np.diag_indices_from(system_matrix)] += penalty
    # Avoid `inv`: its multithreaded LU can deadlock in a process that has forked to start the JVM.
    factor = np.linalg.cholesky(system_matrix)

    def precondition(state: DataFrame) -> DataFrame:
        block = state.join(top_words_df, "word").select("word", "residual").toArrow()
        residuals = block["residual"].take(pc.index_in(words, block["word"])).to_numpy()
        block_corrections = pa.table(
            {"word": words, "correction": _cholesky_solve(factor, residuals)}
        )
        diagonal_correction = F.col("residual") / (F.col("sentences") + penalty)
        return state.join(
            F.broadcast(state.sparkSession.createDataFrame(block_corrections)),
            "word",
            "left",
        ).withColumn("correction", F.coalesce("correction", diagonal_correction))

    return precondition


def _cholesky_solve(factor: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a linear system from its Cholesky `factor` by forward and back substitution."""
    solution = rhs.astype(float)
    for row in range(len(solution)):
        solution[row] = (solution[row] - factor[row, :row] @ solution[:row]) / factor[
            row, row
        ]
    for row in reversed(range(len(solution))):
        solution[row] /= factor[row, row]
        solution[:row] -= solution[row] * factor[row, :row]
    return solution


def _cooccurrence_matrix(sentences: DataFrame, words: pa.Array) -> np.ndarray:
    """Compute the Gram matrix of the per-sentence counts of `words`."""
    num_words = len(words)

    def compute_upper_triangle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices = pc.index_in(pc.list_flatten(batch["words"]), words)
            sentence_indices = pc.list_parent_indices(batch["words"]).filter(
                word_indices.is_valid()
            )
            flat_indices = (
                sentence_indices.to_numpy() * num_words
                + word_indices.drop_null().to_numpy()
            )
            entries, counts = np.unique(flat_indices, return_counts=True)
            sentence_ids, word_ids = np.divmod(entries, num_words)
            weighted_counts = counts * batch["copies"].to_numpy()[sentence_ids]
            end_offsets = np.searchsorted(sentence_ids, sentence_ids, side="right")
            left = right = np.arange(len(entries))
            while len(left):
                cells, inverse = np.unique(
                    word_ids[left] * num_words + word_ids[right], return_inverse=True
                )
                values = np.bincount(inverse, weighted_counts[left] * counts[right])
                yield pa.record_batch(
                    [*np.divmod(cells, num_words), values], ["row", "column", "value"]
                )
                has_next = right + 1 < end_offsets[left]
                left, right = left[has_next], right[has_next] + 1

    cells = (
        sentences.select("words", "copies")
        .mapInArrow(compute_upper_triangle, "row long, column long, value double")
        .groupBy("row", "column")
        .agg(F.sum("value"))
    )
    rows, columns, values = (column.to_numpy() for column in cells.toArrow().columns)
    matrix = np.zeros((num_words, num_words))
    matrix[rows, columns] = matrix[columns, rows] = values
    return matrix
