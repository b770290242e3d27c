from __future__ import annotations

from random import Random
from zlib import crc32

import pytest

from moodtide.llm import jobs
from moodtide.llm.language import LanguageFilters
from tests.llm.corpora import (
    index_by_first_column,
    make_document,
    random_words,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)


def fit_language_filters(spark, rows, **options):
    train_df = with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )
    return LanguageFilters.fit(train_df, **options)


def test_predicts_trained_language_or_und_for_every_document(spark, any_corpus):
    predictions = index_by_first_column(jobs.language_id(spark, any_corpus))
    documents = read_rows(any_corpus, "documents")
    assert len(predictions) == len(documents)
    is_correct = []
    for row in documents:
        held_out, lang, score = predictions[row["doc_id"]]
        assert (
            held_out == (crc32(str(row["doc_id"]).encode()) % 3 == 1)
            and 0 <= score <= 1
        )
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert lang in ({"de", "en", "es", "fr"} if has_letter else {"und"})
        if held_out and row["lang"]:
            is_correct.append(lang == row["lang"])
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    is_held_out = {doc_id: crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(12)}
    rows = [
        make_document(doc_id, "zyx wvu" if held_out else "abc", str(held_out))
        for doc_id, held_out in is_held_out.items()
    ]
    predictions = jobs.language_id(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert {(row.held_out, row.lang_pred, row.score) for row in predictions} == {
        (False, "False", 1),
        (True, "False", 0),
    }


def test_handles_more_than_eight_languages_and_ties(spark):
    rng = Random(0)
    alphabets = {
        f"l{n:02}": "".join(chr(0x4E00 + 3 * n + k) for k in range(4))
        for n in range(20)
    }
    rows = [
        (lang, " ".join(random_words(rng, 400, letters)))
        for lang, letters in alphabets.items()
    ]
    filters = fit_language_filters(
        spark, [*rows, *rows, ("twin", rows[0][1]), (None, "abc"), ("mute", None)]
    )
    assert "mute" not in filters.languages
    for lang, letters in alphabets.items():
        assert (
            filters.identify_text(" ".join(random_words(rng, 10, letters)))[0] == lang
        )


def test_scores_correct_for_false_positives_in_saturated_filter(spark):
    rng = Random(1)
    large_text = " ".join(random_words(rng, 700))
    small_text = " ".join(random_words(rng, 20, "wxyz"))
    filters = fit_language_filters(
        spark, [("large", large_text), ("small", small_text)], slot_bits=12
    )
    assert (
        filters.false_positive_rates[0] > 0.8 > 0.05 > filters.false_positive_rates[1]
    )
    assert filters.identify_text(" ".join(random_words(rng, 300, "wxyz")))[0] == "small"
    unseen_language_text = " ".join(
        random_words(rng, 3000, "абвгдежзиклмнопрстуфхцчшщ")
    )
    assert filters.identify_text(unseen_language_text)[1] == pytest.approx(0, abs=0.2)
