from __future__ import annotations

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodtide.llm.winnowing import (
    Winnowing,
    format_fingerprint,
    jaccard_similarity,
    rolling_hashes,
    shared_positions,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, random_words


def brute_force_fingerprints(text, gram_size, window_size):
    normalized = [
        (offset, ord(char.lower()[0]))
        for offset, char in enumerate(text)
        if not char.isspace()
    ]
    code_points = np.array([code_point for _, code_point in normalized], np.uint64)
    gram_size = min(gram_size, len(normalized))
    starts = range(len(normalized) - gram_size + 1 if normalized else 0)
    hashes = [
        int(rolling_hashes(code_points[start : start + gram_size], gram_size)[0])
        for start in starts
    ]
    windows = (
        starts[start : start + window_size]
        for start in starts[: max(len(starts) - window_size + 1, 1)]
    )
    selected_indices = {
        min(indices, key=lambda i: (hashes[i], -i)) for indices in windows
    }
    return [(hashes[i], normalized[i][0]) for i in sorted(selected_indices)]


@settings(deadline=None)
@given(st.text("aAb \né😀", max_size=80), st.integers(1, 6), st.integers(1, 9))
def test_selects_rightmost_minimum_hash_per_window(text, gram_size, window_size):
    assert list(
        zip(*Winnowing(gram_size, window_size).select(text))
    ) == brute_force_fingerprints(text, gram_size, window_size)


def test_fingerprints_match_brute_force_across_block_boundaries():
    text = " ".join(random_words(Random(0), 13_000))
    assert list(zip(*Winnowing(5, 8).select(text))) == brute_force_fingerprints(
        text, 5, 8
    )


def test_locates_shared_passages_at_guarantee_threshold(spark):
    rng, winnowing = Random(1), Winnowing()
    rows = []
    for _ in range(100):
        prefix, suffix, other_prefix = (
            "".join(random_words(rng, 30)) for _ in range(3)
        )
        passage = "".join(rng.choices("wxyz", k=winnowing.guarantee))
        rows.append(
            (
                prefix + passage + suffix,
                other_prefix + " ".join(passage.upper()),
                len(prefix),
            )
        )
    pairs_df = spark.createDataFrame(rows, "first string, second string, start int")
    first_fingerprint, second_fingerprint = map(
        winnowing.fingerprint, ("first", "second")
    )
    positions_df = pairs_df.select(
        "start", first_fingerprint.alias("first"), second_fingerprint.alias("second")
    ).select("start", shared_positions(F.col("first"), F.col("second")))
    for start, positions in positions_df.collect():
        assert any(
            start <= position < start + winnowing.window for position in positions
        )


def test_self_similarity_is_one_for_edge_cases_and_duplicate_rows(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    fingerprints_df = create_documents_df(spark, rows).withColumn(
        "found", Winnowing().fingerprint("text")
    )
    fingerprint = F.col("found")
    results = fingerprints_df.select(
        "text",
        format_fingerprint(fingerprint),
        jaccard_similarity(fingerprint, fingerprint),
    ).collect()
    assert len(results) == len(rows) and len(set(results)) == len(EDGE_CASE_TEXTS)
    assert all(
        bool(entries) == bool((text or "").strip()) for text, entries, _ in results
    )
    assert {similarity for *_, similarity in results} == {1.0}
    assert fingerprints_df.limit(0).collect() == []
