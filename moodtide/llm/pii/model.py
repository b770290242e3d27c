"""Classifier that predicts which ambiguous candidate spans are PII."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.pii import boosting
from moodtide.llm.pii.arrays import let
from moodtide.llm.pii.candidates import AMBIGUOUS_GENERATORS, KINDS, find_candidates
from moodtide.llm.pii.features import span_features
from moodtide.llm.texts import sanitize_text

# Decision thresholds to try. They start low because false negatives cost more than false positives.
_THRESHOLDS = np.arange(0.3, 1.0, 0.05).round(2).tolist()
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class SpanModel:
    """Boosted `trees`, the `slope` and `shift` that calibrate them, and a threshold per kind."""

    trees: Sequence[boosting.Tree]
    slope: float
    shift: float
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        min_precision: float = 0.95,
        max_candidates: int = 50_000,
    ) -> SpanModel:
        """Fit on each `text` and its ground-truth `spans`, an array of `kind`, `start` and `end`.

        At most `max_candidates` candidate spans are sampled by hash. Candidates from a third of the
        texts are held out to calibrate the probabilities and to select, for each kind, the lowest
        threshold that reaches `min_precision`. The remaining training set must contain both
        positive and negative candidates.
        """
        candidates = _labelled_candidates(examples).orderBy("order", "kind", "start")
        sample = candidates.limit(max_candidates).collect()
        labels, kinds, features, text_hashes = (
            np.array([row[name] for row in sample])
            for name in ("label", "kind", "features", "order")
        )
        is_holdout = text_hashes % _CALIBRATION_FOLDS == 0
        if len(set(labels[~is_holdout])) < 2:
            raise ValueError("the examples must give both true and false proposals")
        trees = boosting.fit_trees(features[~is_holdout], labels[~is_holdout])
        labels, kinds = labels[is_holdout], kinds[is_holdout]
        margins = sum(tree.predict(features[is_holdout]) for tree in trees)
        slope, shift = boosting.fit_calibration(margins, labels)
        probabilities = boosting.sigmoid(slope * margins + shift)
        thresholds = {
            kind: _lowest_threshold(
                probabilities[kinds == kind], labels[kinds == kind], min_precision
            )
            for kind in KINDS
        }
        return cls(trees, slope, shift, thresholds)

    def probability(self, span: Column) -> Column:
        """Return the calibrated probability that a candidate span is PII."""
        margin = let(
            span_features(span),
            lambda features: boosting.predict_margin(self.trees, features),
        )
        return 1 / (1 + F.exp(-(self.slope * margin + self.shift)))

    def threshold(self, kind: Column) -> Column:
        kinds, values = zip(*self.thresholds.items())
        return F.map_from_arrays(F.lit(list(kinds)), F.lit(list(values)))[kind]


def _labelled_candidates(examples: DataFrame) -> DataFrame:
    texts = examples.select(sanitize_text("text").alias("text"), "spans")
    candidates = texts.withColumn(
        "span", F.explode(find_candidates(F.col("text"), AMBIGUOUS_GENERATORS))
    )
    span = F.col("span")

    def is_exact_match(true_span: Column) -> Column:
        same_kind, same_start, same_end = (
            true_span[name] == span[name] for name in ("kind", "start", "end")
        )
        return same_kind & same_start & same_end

    return candidates.select(
        F.xxhash64("text").alias("order"),
        "span.kind",
        "span.start",
        span_features(span).alias("features"),
        F.coalesce(F.exists("spans", is_exact_match), F.lit(False)).alias("label"),
    )


def _lowest_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    def meets_min_precision(threshold: float) -> bool:
        accepted_labels = labels[probabilities >= threshold]
        return accepted_labels.sum() >= min_precision * len(accepted_labels)

    return next(filter(meets_min_precision, _THRESHOLDS), _THRESHOLDS[-1])
