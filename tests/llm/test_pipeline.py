"""The documents injected in this module are synthetic test data."""

from __future__ import annotations

import corpus_pipeline
from moodtide.llm.corpus import read_table
from moodtide.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document,
    read_rows,
    create_arrow_table,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    candidate_ids = {
        row["doc_id"]
        for row in read_rows(data_dir, "labels")
        if row["quality"] > row["toxic"]
    }
    candidates = (
        row
        for row in read_rows(data_dir, "documents")
        if row["doc_id"] in candidate_ids
    )
    clean_rows = list(
        {
            row["lang"]: row for row in candidates if 1000 < row["n_chars"] < 3000
        }.values()
    )
    first_text, second_text = (row["text"] for row in clean_rows[:2])
    injected_rows = [
        make_document(-1, first_text + " idiot moron loser" * 4),
        make_document(-2, "Это текст на языке, которого нет в корпусе."),
        make_document(-3, None),
        make_document(10**6, second_text + " thing"),
        make_document(-4, f"{first_text[:200]} ann@example.org"),
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(
            create_arrow_table("documents", clean_rows * 2 + injected_rows)
        )
    )
    columns, results = documents_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        documents_df = materialize(stage(spark, documents_df, data_dir), name)
        results[name] = documents_df.collect()

    clean_ids = {row["doc_id"] for row in clean_rows}
    assert {
        name: {row.doc_id for row in rows} ^ clean_ids for name, rows in results.items()
    } == {
        "toxicity": {-2, -3, 10**6, -4},
        "language_id": {10**6, -4},
        "near_dedup": {-4},
        "pii": {-4},
        "packing": {-4},
    }
    assert len(results["pii"]) == len(clean_rows) + 1
    (redacted,) = (row for row in results["pii"] if row.doc_id == -4)
    assert redacted.text.endswith(" [EMAIL]") and redacted.n_chars == len(redacted.text)


def test_every_stage_handles_edge_cases_and_duplicate_rows(spark, odd_corpus):
    rows = [
        {},
        *(
            make_document(doc_id, text, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
    ] * 2
    documents_df = with_conflicting_columns(
        spark.createDataFrame(create_arrow_table("documents", rows))
    )
    counts = {
        name: len(stage(spark, documents_df, odd_corpus).collect())
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts["toxicity"] == counts["pii"] == len(rows) < counts["packing"]
    assert counts["language_id"] < counts["near_dedup"] == len(EDGE_CASE_TEXTS) + 2


def test_end_to_end_pipeline_packs_most_documents(spark, odd_corpus):
    packed_count = corpus_pipeline.run(spark, odd_corpus).filter("piece = 0").count()
    assert 0.6 < packed_count / read_table(spark, odd_corpus, "documents").count() < 0.9


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
