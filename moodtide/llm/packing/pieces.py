"""Tokenise documents and split those that exceed the sequence length."""

from __future__ import annotations

import unicodedata
from functools import cache, lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodtide.llm.bpe import token_bytes
from moodtide.llm.texts import TOKEN_ID, TokenizerFile, code_points, map_text

# Regex used by the `ByteLevel` pre-tokenizer to split text into words.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# tiktoken's regex engine overflows its stack on about a million whitespace characters.
_MAX_TIKTOKEN_TEXT_LENGTH = 500_000
_CODE_POINT_LIMIT = 0x20000


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece: `doc_id`, zero-based `piece`, `start`, `length` and packed `ids`.

    Token ids match the `tokenizers` library's encoding of the full text with `tokenizer`, without
    added special tokens, followed by `eos_token_id`. Documents of up to `capacity` tokens stay in
    one piece. Longer ones are split into pieces of `capacity` tokens; only the first may be shorter.

    A null or empty text yields only `eos_token_id`. Rows are processed independently, so duplicate
    rows and rows with a null id get no special handling.
    """

    def encode_and_split(text: str) -> list[tuple[int, int, int, bytes]]:
        token_ids = np.append(
            _get_encoder(tokenizer).encode(text), TOKEN_ID.type(eos_token_id)
        )
        end_offsets = range(
            (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
        )
        return [
            (piece_index, start, end - start, token_ids[start:end].tobytes())
            for piece_index, (start, end) in enumerate(
                zip([0, *end_offsets], end_offsets)
            )
        ]

    return_type = "array<struct<piece: int, start: long, length: long, ids: binary>>"
    tokenized = documents.select(
        F.col(id_column).alias("doc_id"),
        map_text(encode_and_split, return_type, text_column).alias("pieces"),
    )
    # With plain `inline`, the optimizer would add an empty-array filter that reruns tokenisation.
    return tokenized.select("doc_id", F.inline_outer("pieces"))


class _Encoder:
    """A `tokenizers`-compatible encoder that uses the faster `tiktoken` when the output matches."""

    def __init__(self, file: TokenizerFile) -> None:
        self._general = Tokenizer.from_str(file.content)
        self._general.no_truncation()
        self._general.no_padding()
        self._fast = _as_tiktoken(file.settings())

    def encode(self, text: str) -> np.ndarray:
        if (
            self._fast
            and len(text) <= _MAX_TIKTOKEN_TEXT_LENGTH
            and _has_only_stable_characters(text)
        ):
            return self._fast.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_ID
        )


@lru_cache(maxsize=1)
def _get_encoder(file: TokenizerFile) -> _Encoder:
    return _Encoder(file)


def _as_tiktoken(config: dict) -> tiktoken.Encoding | None:
    """Convert plain byte-level BPE with ids in merge order to `tiktoken`; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    tokenizer_type = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        return None
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        return None
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token_bytes(token): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "corpus",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _has_only_stable_characters(text: str) -> bool:
    """Check that every character is classified consistently across Unicode versions.

    `tokenizers` and `tiktoken` may use different versions and disagree on what counts as a letter.
    """
    return (
        text.isascii()
        or _stable_character_mask().take(code_points(text), mode="clip").all()
    )


@cache
def _stable_character_mask() -> np.ndarray:
    """Flag assigned code points whose letter, number or separator status matches Unicode 3.2."""

    def is_stable(character: str) -> bool:
        current = unicodedata.category(character)
        legacy = unicodedata.ucd_3_2_0.category(character)
        return current != "Cn" and (
            current[0] == legacy[0] or not {current[0], legacy[0]} & set("LNZ")
        )

    return np.array(
        [is_stable(chr(codepoint)) for codepoint in range(_CODE_POINT_LIMIT)]
    )
