from __future__ import annotations

from collections import Counter, defaultdict
from struct import pack
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodtide.llm import jobs
from moodtide.llm.packing.configurations import optimize_configurations
from moodtide.llm.packing.layouts import linear_groups, plan_layouts
from moodtide.llm.packing.pieces import tokenize_into_pieces
from moodtide.llm.packing.sequences import assemble_sequences, pack_pieces
from moodtide.llm.stages import SEQUENCE_TOKENIZER
from moodtide.llm.texts import TokenizerFile
from tests.llm.corpora import (
    create_documents_df,
    read_texts_by_id,
    with_conflicting_columns,
)


def count_gapless_sequences(pieces, capacity):
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values(), default=0) <= capacity
    return len(end_offsets)


def test_packs_every_token_once_with_near_optimal_sequence_count(spark, any_corpus):
    tokenizer = Tokenizer.from_str(TokenizerFile.read(SEQUENCE_TOKENIZER).content)
    expected = []
    for doc_id, text in read_texts_by_id(any_corpus).items():
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            chunk = token_ids[max(end - 1024, 0) : end]
            checksum = crc32(pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, piece, end - len(chunk), len(chunk), checksum))
    pieces = jobs.best_fit_packing(spark, any_corpus).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lower_bound = max(
        sum(piece.length for piece in pieces) / 1024,
        sum(p.length > 512 for p in pieces),
    )
    assert count_gapless_sequences(pieces, 1024) <= 1.01 * lower_bound + 1


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9) | st.integers(1, 9)),
    st.integers(1, 12),
)
def test_planned_layouts_preserve_length_histogram(histogram, n_groups):
    planned_counts = Counter()
    for layout, count in plan_layouts(histogram, 60, n_groups).items():
        assert 0 < sum(layout) <= 60 and count > 0
        for length in layout:
            planned_counts[length] += count
    assert planned_counts == histogram


def test_linear_grouping_rounds_lengths_up_to_group_maximum():
    sizes, counts = linear_groups({9: 1, 8: 3, 7: 1, 6: 2, 5: 1}, n_groups=3)
    assert (sizes.tolist(), counts.tolist()) == ([9, 8, 6], [3, 3, 2])


def test_configurations_are_optimal_on_best_fit_decreasing_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    _, sequence_counts = optimize_configurations(
        *map(np.array, zip(*histogram.items())), capacity=100
    )
    assert sequence_counts.sum() == pytest.approx(9000)
    assert plan_layouts(histogram, 100).total() <= 9000 * 1.005


def test_packing_is_partition_independent_with_skew_duplicates_and_null_keys(spark):
    rows = [(i % 900 or None, 0, 5 if i % 3 else 1 + i % 16) for i in range(3000)]
    pieces_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, piece int, length long")
    )
    first, second = (
        pack_pieces(pieces_df.repartition(n), 16).collect() for n in (2, 7)
    )
    assert Counter(piece[:3] for piece in first) == Counter(rows)
    assert Counter(first) == Counter(second)
    count_gapless_sequences(first, 16)


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_piece_with_invalid_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            16,
        )


def test_sequences_are_assembled_from_their_pieces(spark):
    rows = [(1, "a b c d e"), (None, None), (None, None)]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows), TokenizerFile.read(SEQUENCE_TOKENIZER), 4, 2
    )
    sequences = assemble_sequences(pack_pieces(pieces_df, 4)).collect()
    assert sorted(
        (np.frombuffer(row.ids, "<u4").tolist(), row.offsets) for row in sequences
    ) == [
        ([64, 275, 2, 2], [0, 2, 3]),
        ([269, 288, 304, 2], [0]),
    ]
