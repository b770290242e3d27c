from __future__ import annotations

import json
from hashlib import sha256
from struct import pack

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodtide.llm import jobs
from moodtide.llm.bpe import BpeCodec
from moodtide.llm.texts import TokenizerFile
from tests.llm.corpora import (
    index_by_first_column,
    create_documents_df,
    read_texts_by_id,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request):
    tokenizer_file = TokenizerFile.read(request.param)
    return BpeCodec(tokenizer_file), Tokenizer.from_str(tokenizer_file.content)


def pack_token_ids(ids):
    return pack(f"<{len(ids)}I", *ids)


def test_round_trip_job_matches_tokenizers_library(spark, any_corpus):
    reference = Tokenizer.from_str(TokenizerFile.read(jobs.WORD_TOKENIZER).content)
    expected = {}
    for doc_id, text in read_texts_by_id(any_corpus).items():
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        expected[doc_id] = (
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        )
    assert index_by_first_column(jobs.bpe_round_trip(spark, any_corpus)) == expected


@settings(max_examples=600, deadline=None)
@given(
    st.text() | st.text("ab'sS \n\xa0.", max_size=60) | st.text("aeinrst", max_size=200)
)
def test_encode_matches_reference_for_any_text(codecs, text):
    codec, reference = codecs
    assert codec.encode_text(text) == pack_token_ids(
        reference.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 51_000)))
def test_decode_matches_reference_including_unknown_ids_and_invalid_utf8(codecs, ids):
    codec, reference = codecs
    assert codec.decode_ids(pack_token_ids(ids)) == reference.decode(
        ids, skip_special_tokens=False
    )


def test_byte_level_codec_round_trips_each_row(spark):
    codec = BpeCodec(TokenizerFile.read("byte_bpe_50k.json"))
    rows = [(1, "twice  über\n"), (1, "twice  über\n"), (None, "no id"), (2, None)]
    decoded = (
        create_documents_df(spark, rows)
        .select(codec.decode(codec.encode("text")))
        .collect()
    )
    assert sorted(text for (text,) in decoded) == sorted(text or "" for _, text in rows)


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = TokenizerFile.read("byte_bpe_50k.json").settings()
    config["model"]["dropout"] = 0.1
    (tmp_path / "altered.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(TokenizerFile.read("altered.json", str(tmp_path)))
