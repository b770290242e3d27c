from __future__ import annotations

import math

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_document, read_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write some sample rows plus edge cases, each text under both a negative and a very large id."""
    edge_case_ids = [
        *range(-len(EDGE_CASE_TEXTS), 0),
        *range(2**62, 2**62 + len(EDGE_CASE_TEXTS)),
    ]
    edge_case_rows = list(zip(edge_case_ids, EDGE_CASE_TEXTS * 2))
    vectors = [
        None,
        [None] * 64,
        [math.nan] * 64,
        [math.inf] * 64,
        *[[0.0] * 64] * 8,
        [-9.5] * 64,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=read_rows(data_dir, "documents")[:150]
        + [make_document(doc_id, text, lang=None) for doc_id, text in edge_case_rows],
        labels=[
            *read_rows(data_dir, "labels"),
            {"doc_id": -1},
            {"doc_id": -13, "toxic": 1},
        ],
        embeddings=read_rows(data_dir, "embeddings")[:60]
        + [
            {"vec_id": -50 * i, "embedding": vector}
            for i, vector in enumerate(vectors, 1)
        ],
        pages=[{"page_id": page_id, "html": text} for page_id, text in edge_case_rows],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
