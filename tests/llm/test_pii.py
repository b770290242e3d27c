"""All addresses, numbers and keys in this module are synthetic test data."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtide.llm import jobs
from moodtide.llm.pii import boosting
from moodtide.llm.pii.examples import default_model, generate_examples
from moodtide.llm.pii.spans import find_spans, redact
from tests.llm.corpora import (
    index_by_first_column,
    make_document,
    create_documents_df,
    read_texts_by_id,
    write_corpus,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_rule_based_spans_are_exact(spark, corpus_dir):
    results = index_by_first_column(jobs.pii_scan(spark, corpus_dir))
    texts = read_texts_by_id(corpus_dir)
    assert results.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [
            f"{pii_type}:{match.start()}:{match.end()}"
            for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
            if pii_type != "email" or "@" in text
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        counts = [
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in REFERENCE_PII_RULES
        ]
        assert results[doc_id][:5] == (
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        ), text
        assert set(spans) <= set(results[doc_id][5].split(","))


def test_rule_based_spans_match_reference(spark, any_corpus):
    assert_rule_based_spans_are_exact(spark, any_corpus)


def test_rule_based_spans_match_reference_on_fuzzed_text(spark, tmp_path):
    rng = Random(0)
    fragments = [
        *"a@._- +()😀\n",
        "x@y.z",
        "0",
        "1.",
        "255.",
        "256",
        "0001.",
        "4111111111111111",
        "+49 30123",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0.00.000.0000255 1.2.3.260",
        "9" * 30 + ".1.1.1",
    ]
    rows = [make_document(*row) for row in enumerate(texts)]
    assert_rule_based_spans_are_exact(spark, write_corpus(tmp_path, documents=rows))


def test_redacts_pii_based_on_format_and_context(spark):
    key = "3f9a0c51d7e24b68a1c9e05f7d3b2a64c8e1f097"
    expected_redactions = {
        "😀 ann@example.org, 10.0.0.1 or +1 (555) 010-4477.": "😀 [EMAIL], [IP] or [PHONE].",
        "Call me on 5550104477 today": "Call me on [PHONE] today",
        "(555) 010-4477 / SSN 123-45-6789": "[PHONE] / SSN [NATIONAL_ID]",
        f'token = "{key}"': 'token = "[SECRET]"',
        "see 4111111111111111 5500005555555559": "see [CARD] [CARD]",
        "ann [at] example [dot] org": "[EMAIL]",
        "IBAN DE00 1234 5678 9012 3456 78": "IBAN [IBAN]",
        "+1 555 010 4477@example.org!": "[PHONE]!",
        "a@b.cd " * 5000: "[EMAIL] " * 5000,
    }
    non_pii_texts = [
        *(
            None,
            "",
            "order 5550104477 shipped",
            f"commit {key}",
            "on 2024-02-28 at 12:30:45",
        ),
        *("Version 2.0, pages 120-134", "1 " * 50_000, "7" * 50_000, "a.b" * 30_000),
    ]
    expected = expected_redactions | {text: text for text in non_pii_texts}
    documents_df = create_documents_df(spark, [(None, text) for text in expected] * 2)
    redacted_df = documents_df.select(
        "text", redact("text", find_spans("text", default_model(spark)))
    )
    results = redacted_df.collect()
    assert dict(results) == expected and len(results) == 2 * len(expected)
    assert not re.search(
        "Python|Pandas|MapInArrow", redacted_df._jdf.queryExecution().toString()
    )


def test_model_is_accurate_on_unseen_sentences(spark):
    examples_df = generate_examples(spark, 1500, seed=1)
    rows = examples_df.withColumn(
        "found", find_spans("text", default_model(spark))
    ).collect()
    true_positives = [
        any(span[:3] == row.spans[0] for span in row.found) for row in rows if row.spans
    ]
    false_positives = [
        any(not span.is_certain for span in row.found) for row in rows if not row.spans
    ]
    assert np.mean(true_positives) > 0.95 and np.mean(false_positives) < 0.03


def test_boosted_trees_learn_xor_and_spark_predictions_match_numpy(spark):
    features = np.random.default_rng(0).random((400, 3))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0.3)
    trees = boosting.fit_trees(features[:300], labels[:300], n_trees=20, depth=3)
    margins = sum(tree.predict(features[300:]) for tree in trees)
    assert np.mean((margins > 0) == labels[300:]) > 0.9
    test_df = spark.createDataFrame(
        [(row,) for row in features[300:].tolist()], "features array<double>"
    )
    predictions = test_df.select(
        boosting.predict_margin(trees, F.col("features"))
    ).collect()
    assert [margin for (margin,) in predictions] == pytest.approx(margins)
