"""A recursive neural tensor network that classifies parse trees (Socher et al., EMNLP 2013).

Each token is a leaf with a tag and its lemma's vector. Rules merge adjacent nodes by tag, the
network computes each parent's vector from those of its children, and the root is classified.
Spark splits and tokenizes the sentences; each task evaluates many trees together, level by level.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from moodtide.functions.text import tokens
from moodtide.models.base import with_matrices
from moodtide.session import ship_library

UNKNOWN_TOKEN = "*"
# Limit table size because every task holds the whole model in memory.
MAX_MODEL_ROWS = 500_000

# Fallback priority and parent tag for adjacent nodes that match no rule.
_NO_RULE = (math.inf, "X")
_POST_BATCH_SIZE = 256
_MERGE_BATCH_SIZE = 2048


class TreeModel:
    """A `SentenceModel` built from the tables in `schemas.TREE_MODEL`.

    The word `*` is the fallback for out-of-vocabulary tokens and for sentences with no tokens.
    """

    def __init__(
        self,
        words: DataFrame,
        rules: DataFrame,
        vectors: DataFrame,
        units: DataFrame,
        classes: DataFrame,
    ) -> None:
        vectors_by_lemma = {
            row.lemma: np.array(row.vector) for row in _collect_rows(vectors)
        }
        self._leaves = {
            row.word: (row.tag, vectors_by_lemma[row.lemma])
            for row in _collect_rows(words)
        }
        if UNKNOWN_TOKEN not in self._leaves:
            raise ValueError(f"the model's words lack a row for {UNKNOWN_TOKEN}")
        self._rules = {
            (row.left_tag, row.right_tag): (row.priority, row.parent_tag)
            for row in _collect_rows(rules)
        }
        self._units = _weights(units, "unit", "bias", "linear", "tensor")
        self._classes = _weights(classes, "index", "bias", "linear")

    def predict(self, df: DataFrame) -> DataFrame:
        ship_library(df.sparkSession)

        @F.arrow_udf("array<array<double>>")
        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _POST_BATCH_SIZE):
                    yield self._answer(batch.slice(start, _POST_BATCH_SIZE).to_pylist())

        return with_matrices(
            df, predict_probabilities(F.transform("sentence_texts", tokens))
        )

    def _answer(self, posts: list[list[list[str]] | None]) -> pa.Array:
        bias, linear = self._classes
        logits = (
            bias
            + self._roots([words for post in posts for words in post or ()]) @ linear.T
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        matrices = iter((exp_logits / exp_logits.sum(axis=1, keepdims=True)).tolist())
        predictions = [post and list(islice(matrices, len(post))) for post in posts]
        return pa.array(predictions, pa.list_(pa.list_(pa.float64())))

    def _roots(self, sentences: list[list[str]]) -> np.ndarray:
        """Compute each sentence's root vector. A parent's vector overwrites its left child's."""
        unknown_leaf = self._leaves[UNKNOWN_TOKEN]
        leaves = []
        sentence_offsets = []
        merges_by_height = defaultdict(list)
        for words in sentences:
            tags, vectors = zip(
                *(
                    self._leaves.get(word, unknown_leaf)
                    for word in words or [UNKNOWN_TOKEN]
                )
            )
            offset = len(leaves)
            for height, left, right in self._parse(list(tags)):
                merges_by_height[height].append((offset + left, offset + right))
            sentence_offsets.append(offset)
            leaves += vectors
        nodes = np.reshape(leaves, (-1, len(unknown_leaf[1])))
        for _, merges in sorted(merges_by_height.items()):
            for start in range(0, len(merges), _MERGE_BATCH_SIZE):
                pairs = np.array(merges[start : start + _MERGE_BATCH_SIZE])
                nodes[pairs[:, 0]] = self._parents(nodes[pairs].reshape(len(pairs), -1))
        return nodes[sentence_offsets]

    def _parse(self, tags: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield each merge's height and the first leaf index of its left and right subtrees.

        The pair with the lowest priority value is merged first, with ties going to the leftmost.
        If no rule matches, the last two nodes are merged.
        """
        span_starts = list(range(len(tags)))
        heights = [0] * len(tags)
        candidates = [self._rules.get(pair, _NO_RULE) for pair in zip(tags, tags[1:])]
        while candidates:
            rule = min(candidates)
            pos = len(candidates) - 1 if rule == _NO_RULE else candidates.index(rule)
            tags[pos : pos + 2] = [rule[1]]
            heights[pos : pos + 2] = [max(heights[pos : pos + 2]) + 1]
            yield heights[pos], span_starts[pos], span_starts.pop(pos + 1)
            del candidates[pos]
            for i in range(max(pos - 1, 0), min(pos + 1, len(candidates))):
                candidates[i] = self._rules.get((tags[i], tags[i + 1]), _NO_RULE)

    def _parents(self, children: np.ndarray) -> np.ndarray:
        bias, linear, tensor = self._units
        quadratic = np.einsum(
            "nuj,nj->nu", np.tensordot(children, tensor, (1, 1)), children
        )
        return np.tanh(bias + children @ linear.T + quadratic)


def _collect_rows(table: DataFrame) -> list[Row]:
    rows = table.take(MAX_MODEL_ROWS + 1)
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(f"a table of the model has more than {MAX_MODEL_ROWS} rows")
    return rows


def _weights(table: DataFrame, sort_column: str, *columns: str) -> list[np.ndarray]:
    rows = sorted(_collect_rows(table), key=lambda row: row[sort_column])
    return [np.array([row[column] for row in rows]) for column in columns]
