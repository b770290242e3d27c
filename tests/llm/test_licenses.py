from __future__ import annotations

import re

import pytest

from moodtide.llm import jobs
from moodtide.llm.license_templates import NOTICES
from moodtide.llm.licenses import WORD, scan_licenses
from tests.llm.corpora import (
    index_by_first_column,
    make_document,
    create_documents_df,
    read_texts_by_id,
    write_corpus,
)

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
MIT_LICENSE_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software '
    "without restriction"
)


def expected_base_columns(text):
    words = re.findall(WORD, text.encode().lower().decode())
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def assert_base_matches_are_exact(spark, corpus_dir):
    actual = index_by_first_column(jobs.license_scan(spark, corpus_dir))
    expected = {
        doc_id: expected_base_columns(text)
        for doc_id, text in read_texts_by_id(corpus_dir).items()
    }
    assert {doc_id: row[:5] for doc_id, row in actual.items()} == expected
    for *_, base_labels, labels, score in actual.values():
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0.5 <= score <= 1 if labels else score == 0


def test_base_phrases_match_brute_force_search(spark, any_corpus):
    assert_base_matches_are_exact(spark, any_corpus)


def test_base_phrase_matching_handles_boundaries_repeats_and_near_misses(
    spark, tmp_path
):
    texts = [
        "CC-BY cc_by CC\nBY",
        "cc cc by by cc",
        "by",
        "rights reserved, all rights",
        "ALL RIGHTS RESERVED." * 5000,
        "general\N{NO-BREAK SPACE}public license, general public licenses, général public license",
        "all rİghts reserved; GNU general public license",
    ]
    rows = [make_document(*row) for row in enumerate(texts)]
    assert_base_matches_are_exact(spark, write_corpus(tmp_path, documents=rows))


def test_every_template_matches_its_own_text(spark):
    rows = [
        (doc_id, f"Some prose. {re.sub('[{}]', '', text)}.")
        for doc_id, (_, text) in enumerate(NOTICES)
    ]
    results = scan_licenses(create_documents_df(spark, rows)).collect()
    assert len(results) == len(NOTICES)
    assert all(
        NOTICES[row.doc_id][0] in row.labels and row.score == 1 for row in results
    )


def test_fuzzy_match_penalizes_edits_and_requires_key_phrases_in_position(spark):
    rows = [
        (
            1,
            MIT_LICENSE_GRANT.replace(
                "any person obtaining", "any and every kind person receiving"
            ),
        ),
        (2, MIT_LICENSE_GRANT.replace("without restriction", "with one restriction")),
        (3, MIT_LICENSE_GRANT.replace("free of charge,", "filler " * 30)),
        (4, "Licensed under the Apache License, Version 1.1"),
    ]
    results = index_by_first_column(
        scan_licenses(create_documents_df(spark, rows)).select(
            "doc_id", "labels", "score"
        )
    )
    assert results[1][0] == ["mit"] and 0.8 < results[1][1] < 1
    assert results[2] == results[3] == results[4] == ([], 0)


def test_scan_counts_duplicate_rows_once_and_uses_no_python_udfs(spark):
    result_df = scan_licenses(
        create_documents_df(spark, [(1, "cc by"), (1, "cc by"), (None, "cc by")])
    )
    assert index_by_first_column(result_df.select("doc_id", "n_base")) == {
        1: (1,),
        None: (1,),
    }
    assert not re.search(
        "Python|Pandas|MapInArrow", result_df._jdf.queryExecution().toString()
    )


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            create_documents_df(spark, []), notices=[("house", "house rules apply")]
        )
