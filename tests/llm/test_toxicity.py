"""The insults and obfuscated spellings in this module are synthetic test data."""

from __future__ import annotations

from random import Random
from zlib import crc32

import pytest

from moodtide.llm import corpus, jobs
from moodtide.llm.toxicity.learning import learn_lexicon
from moodtide.llm.toxicity.lexicon import THRESHOLD, ToxicLexicon
from tests.llm.corpora import (
    index_by_first_column,
    create_documents_df,
    random_words,
    read_rows,
    read_texts_by_id,
    write_corpus,
)

LEXICON = ToxicLexicon(
    {"idiot*": 1, "loser": 1, "trash": 0.5, "sot": 1, "año": 1, "go away": 1}
)


@pytest.mark.parametrize(
    "text, terms",
    [
        ("IDIOTS!!! Idiot$$$", {"idiot*": 2}),
        ("1d10t, l0$er, 1053r, tr@sh, id!ot", {"idiot*": 2, "loser": 2, "trash": 1}),
        (
            "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}diot ｌｏｓｅｒ 𝐭𝐫𝐚𝐬𝐡",
            None,
        ),
        ("ídíót lo\N{ZERO WIDTH SPACE}ser tra\N{COMBINING TILDE}sh", None),
        ("go,\n away", {"go away": 1}),
        ("closer, ioser, losers, 507, ano", {}),
        ("the Trash can is trash", {"trash": 1}),
    ],
)
def test_matches_obfuscated_terms_but_not_similar_words_or_allowlisted_phrases(
    text, terms
):
    default_terms = {"idiot*": 1, "loser": 1, "trash": 1}
    assert LEXICON.match(text)[0] == (default_terms if terms is None else terms)


def test_score_uses_weight_per_word_without_truncating_text():
    assert LEXICON.score_text("fine " * 49 + "loser") == pytest.approx(THRESHOLD)
    assert LEXICON.score_text("fine " * 49 + "trash") == pytest.approx(7 / 13)
    assert 0 < LEXICON.score_text("fine " * 100_000 + "loser") < 0.01


def test_scores_every_document(spark, any_corpus):
    predictions = index_by_first_column(jobs.toxicity(spark, any_corpus))
    texts = read_texts_by_id(any_corpus)
    assert predictions.keys() == texts.keys()
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= bool(texts[doc_id]) and predicted == (score >= 0.7)


def test_predictions_are_accurate_on_held_out_documents(spark, test_data):
    corpus_dir = str(test_data / "sf0.1")
    labelled_df = jobs.toxicity(spark, corpus_dir).join(
        corpus.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_are_excluded_from_training(spark, data_dir, tmp_path):
    labels = read_rows(data_dir, "labels")
    for row in labels:
        row["toxic"] ^= crc32(str(row["doc_id"]).encode()) % 3 == 1
    flipped_dir = write_corpus(
        tmp_path, documents=read_rows(data_dir, "documents"), labels=labels
    )
    assert corpus.train_toxic_lexicon(spark, flipped_dir) == corpus.train_toxic_lexicon(
        spark, data_dir
    )


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(spark):
    rng = Random(0)
    passage = " ".join(random_words(rng, 40))
    texts = [" ".join(random_words(rng, 40)) for _ in range(300)]
    toxic_texts = [f"{text} grumbo" for text in texts[:30]] + [
        f"{passage} grumbo {n}" for n in range(20)
    ]
    rows = list(enumerate([*toxic_texts, *texts[30:]]))
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows]
    labels = spark.createDataFrame(
        [*labels, *labels, (None, 1), (0, None)], "doc_id long, toxic int"
    )
    lexicon = learn_lexicon(
        create_documents_df(spark, [*rows, *rows, (None, "grumbo")]), labels
    )
    assert (
        lexicon.score_text(f"{texts[-1]} grumb0")
        > THRESHOLD
        > lexicon.score_text(passage)
    )


def test_detects_common_insults_without_training_labels(spark, empty_corpus):
    lexicon = corpus.train_toxic_lexicon(spark, empty_corpus)
    assert lexicon.score_text("You m0r0ns, go to hell!") > THRESHOLD
    assert lexicon.score_text("An idiot-proof recipe for jerk chicken.") == 0


def test_labels_override_observed_seed_terms_and_preserve_unseen_terms(spark):
    rows = [
        (doc_id, f"the loser of match {doc_id} plays again") for doc_id in range(100)
    ]
    documents_df = create_documents_df(spark, rows)
    labels_df = documents_df.selectExpr("doc_id", "0 AS toxic")
    lexicon = learn_lexicon(documents_df, labels_df, known={"loser": 0.5, "moron": 0.9})
    assert lexicon == ToxicLexicon({"moron": 0.9})
    assert learn_lexicon(documents_df, labels_df, known={}) == ToxicLexicon({})
    with pytest.raises(ValueError, match="below 1"):
        learn_lexicon(documents_df, labels_df, known={"moron": 1})
