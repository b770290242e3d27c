"""Learn a toxicity lexicon in any language from document-level labels.

Candidates are words and stems that occur mostly in toxic texts. Many are spurious correlations,
such as the rare words of a heavily duplicated toxic text. Weights are therefore fitted with a
noisy-OR model, in which each term can independently make a text toxic and the terms of a text
compete to explain its label. Seed terms have a prior weight, which enough labels can override.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.texts import slice_batches, map_text, sanitize_text
from moodtide.llm.toxicity.folding import fold_text
from moodtide.llm.toxicity.insults import COMMON_INSULTS
from moodtide.llm.toxicity.lexicon import (
    EXCEPTION_PHRASES,
    LENGTH_PRIOR,
    STEM_MARK,
    ToxicLexicon,
)
from moodtide.session import materialize, ship_library

STEM_LENGTHS = (4, 5, 6, 7)
MAX_WORD_LENGTH = 40

# Minimum precision and log-likelihood ratio (against the base rate) for a candidate term.
_MIN_PRECISION = 0.7
_MIN_SIGNIFICANCE = 5.0
# Pseudocount of extra texts per term. They count as clean unless the term has a prior weight.
_SMOOTHING = 2.0
# Probability that a text is toxic for a reason not covered by the lexicon.
_LEAK_PROBABILITY = 0.01
_EM_ITERATIONS = 200
_MIN_WEIGHT = 0.02


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    known: Mapping[str, float] = COMMON_INSULTS,
) -> ToxicLexicon:
    """Fit weights and a cutoff to `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic`).

    At most `max_examples` labels are sampled by id hash. Null ids and labels other than 0 and 1
    are ignored, an id with conflicting labels is treated as toxic, and examples are deduplicated.
    Learning new terms requires examples of both classes. With no examples, the lexicon contains
    only the `known` seed terms, whose weights must be probabilities in [0, 1).
    """
    if not all(0 <= weight < 1 for weight in known.values()):
        raise ValueError("the weights of known terms must be at least 0 and below 1")
    ship_library(documents.sparkSession)
    examples = materialize(
        _sample_examples(documents, labels, max_examples), "toxic-examples"
    )
    candidates = dict.fromkeys(known, 0.0) | _select_candidate_terms(examples)
    terms = list(candidates)
    matches = _matches(examples, terms, exceptions)
    if not len(matches):
        return ToxicLexicon(known, exceptions=exceptions)

    is_toxic = matches["toxic"].to_numpy()
    n_words = matches["n_words"].to_numpy()
    text_ids = pc.list_parent_indices(matches["terms"]).to_numpy()
    term_ids, counts = (
        pc.list_flatten(matches[name]).to_numpy() for name in ("terms", "repeats")
    )
    prior = np.array([known.get(term, 0.0) for term in terms])
    weights = _smooth_by_word_family(
        _noisy_or_weights(text_ids, term_ids, is_toxic, prior), candidates
    )
    totals = np.bincount(text_ids, weights[term_ids] * counts, len(matches))
    densities = totals / (n_words + LENGTH_PRIOR)
    term_weights = {
        term: float(weight) for term, weight in zip(terms, weights) if weight
    }
    return ToxicLexicon(term_weights, _best_cutoff(densities, is_toxic), exceptions)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sample = (
        labels.filter(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return labelled.select(sanitize_text("text").alias("text"), "toxic").distinct()


def _select_candidate_terms(examples: DataFrame) -> dict[str, float]:
    """Return candidate terms with their smoothed precision as predictors of toxicity."""
    (base_rate,) = examples.agg(F.avg(F.col("toxic").cast("int"))).first()
    if base_rate in (None, 0, 1):
        return {}
    counts = (
        examples.mapInArrow(_count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    precision = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * F.log(precision / base_rate) + F.coalesce(
        clean * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
    )
    candidates = counts.filter(
        (toxic > 1)
        & (precision >= _MIN_PRECISION)
        & (log_likelihood_ratio >= _MIN_SIGNIFICANCE)
    )
    rows = sorted(
        candidates.select(
            "term", "toxic", toxic / (toxic + clean + _SMOOTHING)
        ).collect()
    )
    support = {term: n_toxic for term, n_toxic, _ in rows}
    # A stem that matches no more toxic texts than a longer term would only add false positives.
    redundant_stems = {
        stem
        for term in support
        for stem in _stems(term.removesuffix(STEM_MARK))
        if stem != term and support.get(stem) == support[term]
    }
    return {
        term: toxic_rate for term, _, toxic_rate in rows if term not in redundant_stems
    }


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and clean document frequencies of each word and stem, per batch slice."""
    for batch in slice_batches(batches):
        toxic, clean = Counter(), Counter()
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            words = {
                word for word in fold_text(text).split() if len(word) <= MAX_WORD_LENGTH
            }
            (toxic if is_toxic else clean).update(words.union(*map(_stems, words)))
        if terms := list(toxic.keys() | clean.keys()):
            columns = (
                terms,
                [toxic.get(t, 0) for t in terms],
                [clean.get(t, 0) for t in terms],
            )
            yield pa.record_batch(list(columns), ["term", "toxic", "clean"])


def _stems(word: str) -> list[str]:
    return [word[:length] + STEM_MARK for length in STEM_LENGTHS if length <= len(word)]


def _matches(
    examples: DataFrame, terms: list[str], exceptions: Sequence[str]
) -> pa.Table:
    """Collect the indices and counts of the terms that the scorer matches in each example."""
    matcher = ToxicLexicon(dict.fromkeys(terms, 1.0), exceptions=exceptions)
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}

    def match(text: str) -> tuple[int, list[int], list[int]]:
        term_counts, n_words = matcher.match(text)
        return (
            n_words,
            [term_to_id[term] for term in term_counts],
            list(term_counts.values()),
        )

    matched = map_text(
        match, "struct<n_words: int, terms: array<int>, repeats: array<int>>", "text"
    )
    df = examples.select(
        F.xxhash64("text", "toxic").alias("order"), "toxic", matched.alias("m")
    )
    # Sort so that floating-point sums, and therefore the weights, do not depend on partitioning.
    return df.select("order", "toxic", "m.*").toArrow().sort_by("order")


def _noisy_or_weights(
    text_ids: np.ndarray, term_ids: np.ndarray, is_toxic: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each term's probability of making a text toxic by expectation maximization."""
    n_terms = len(prior)
    occurrences = np.bincount(term_ids, minlength=n_terms) + _SMOOTHING
    text_ids, term_ids = text_ids[is_toxic[text_ids]], term_ids[is_toxic[text_ids]]
    weights = np.full(n_terms, 0.5)
    for _ in range(_EM_ITERATIONS):
        p_clean = (1 - _LEAK_PROBABILITY) * np.exp(
            np.bincount(text_ids, np.log1p(-weights)[term_ids])
        )
        expected_counts = weights * np.bincount(
            term_ids, 1 / (1 - p_clean[text_ids]), n_terms
        )
        weights = (expected_counts + _SMOOTHING * prior) / occurrences
    return np.where(weights >= _MIN_WEIGHT, weights, 0.0)


def _smooth_by_word_family(
    weights: np.ndarray, candidates: Mapping[str, float]
) -> np.ndarray:
    """Smooth weights within each word family (terms that share a prefix).

    If at least two terms in a family have nonzero weights, each term's weight is raised to at least
    its smoothed precision times the family's maximum weight. Rare variants of an insult seldom
    occur alone, so the noisy-OR model would otherwise explain them away.
    """
    families = defaultdict(list)
    for term, weight in zip(candidates, weights):
        if weight:
            families[term[: STEM_LENGTHS[0]]].append(weight)
    max_weights = {
        stem: max(values) for stem, values in families.items() if len(values) > 1
    }
    lower_bounds = [
        max_weights.get(term[: STEM_LENGTHS[0]], 0) * precision
        for term, precision in candidates.items()
    ]
    return np.maximum(weights, lower_bounds)


def _best_cutoff(densities: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the lowest midpoint between adjacent densities that minimizes misclassifications."""
    if not densities[is_toxic].any():
        return ToxicLexicon.cutoff
    unique_densities = np.unique(np.append(densities, 0.0))
    cutoffs = (unique_densities[:-1] + unique_densities[1:]) / 2
    false_negatives = np.searchsorted(np.sort(densities[is_toxic]), cutoffs)
    true_negatives = np.searchsorted(np.sort(densities[~is_toxic]), cutoffs)
    return float(cutoffs[np.argmin(false_negatives - true_negatives)])
