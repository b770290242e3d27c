"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is a valid encoding if and only if the text of each adjacent pair, in isolation,
encodes to that same pair. The encoder therefore never applies merges. It scans a word right to
left, takes the longest Aho-Corasick match ending at the current position, checks compatibility
with the next token, and backtracks to shorter tokens on failure. Each suffix of a word has only one
valid encoding, so no position is visited twice and the runtime is linear in the word length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
from pyspark.sql import Column
from tokenizers import Tokenizer

from moodtide.functions.columns import ColumnOrName
from moodtide.llm.texts import TOKEN_ID, TokenizerFile, map_text, map_column

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}

# A space is not a byte-level symbol, so it is safe to use as the end-of-word marker.
_WORD_END = " "
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Tokens never span a boundary from non-whitespace to whitespace, so it is safe to split there.
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHE_KEY_LENGTH = 40


@dataclass(frozen=True)
class BpeCodec:
    """Column encoder and decoder that matches the `tokenizers` library for the same `file`.

    `file` must define a byte-level BPE tokenizer whose words end at whitespace. Special tokens are
    not added, but any that appear in the text map to their IDs. No truncation or padding is
    applied. Token IDs are packed into binary values as little-endian unsigned 32-bit integers.

    Rows are processed independently, without a shuffle. Duplicate rows produce duplicate results,
    null text and IDs are treated as empty, and text of any length is encoded in full.
    """

    file: TokenizerFile

    def __post_init__(self) -> None:
        _check_supported(self.file.settings())

    def encode(self, text: ColumnOrName) -> Column:
        return map_text(self.encode_text, "binary", text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode `ids` to text, including special tokens. Unknown IDs are skipped."""
        return map_column(self.decode_ids, "string", ids)

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode in a single Python pass, returning a struct of `ids` and `decoded`."""

        def encode_and_decode(value: str) -> tuple[bytes, str]:
            ids = self.encode_text(value)
            return ids, self.decode_ids(ids)

        return map_text(encode_and_decode, "struct<ids: binary, decoded: string>", text)

    def encode_text(self, text: str) -> bytes:
        return _text_encoder(self.file).encode(text)

    def decode_ids(self, ids: bytes | None) -> str:
        return _offset_table(self.file).decode(np.frombuffer(ids or b"", TOKEN_ID))


class WordEncoder:
    """Backtracking encoder for a single word of byte-level symbols."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._word_end = _WORD_END if suffix else ""
        token_texts = {
            token: name[0] + (self._word_end if name[1:] else "")
            for name, token in vocabulary.items()
            if name[1:] in ("", suffix)
        }
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = {token: (-1, token, token) for token in token_texts}
        known_tokens = set(token_texts)
        for rank, merge in enumerate(model["merges"]):
            names = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (vocabulary[name] for name in (*names, "".join(names)))
            if not known_tokens >= {left, right}:
                raise ValueError(
                    f"the merge {names} comes before the merges of its parts"
                )
            known_tokens.add(token)
            # Skip merges whose parts can never be adjacent, as the merged token is unreachable.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart((left, right))
            ):
                self._ranks[left, right] = rank
                self._origins[token] = rank, left, right
                token_texts[token] = token_texts[left] + token_texts[right]

        self._matches = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, token_text in token_texts.items():
            self._matches.add_word(token_text, token)
        self._matches.make_automaton()
        self._lengths = {
            token: len(token_text) for token, token_text in token_texts.items()
        }
        self._next_shorter = {
            token: self._longest_by_end(token_text[1:]).get(len(token_text) - 2)
            for token, token_text in token_texts.items()
        }
        self._compatible = _BoundedCache(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        word += self._word_end
        longest_matches = self._longest_by_end(word)
        tokens: list[int] = []
        end = len(word) - 1
        while end >= 0:
            token = longest_matches[end]
            while tokens and not self._compatible[token, tokens[-1]]:
                while (token := self._next_shorter[token]) is None:
                    token = tokens.pop()
                    end += self._lengths[token]
            tokens.append(token)
            end -= self._lengths[token]
        return tokens[::-1]

    def _longest_by_end(self, word: str) -> dict[int, int]:
        longest_matches: dict[int, int] = {}
        # The automaton yields the longest match first for each end position.
        for end, token in self._matches.iter(word):
            if end not in longest_matches:
                longest_matches[end] = token
        return longest_matches

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Check that no merge crosses the boundary of two tokens, during or after their own merges.

        Their merges are undone in reverse order. On equal ranks, the leftmost merge applies first.
        """
        left, right = pair
        rank_limit = float("inf")
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


class _TextEncoder:
    """Encodes text word by word, using the tokenizer's own normalizer and pre-tokenizer."""

    def __init__(self, file: TokenizerFile) -> None:
        settings = file.settings()
        tokenizer = Tokenizer.from_str(file.content)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {
            added["content"]: added["id"] for added in settings["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        encoder = WordEncoder(settings["model"])
        self._words = _BoundedCache(lambda word: _pack_ids(encoder.encode(word)))
        self._chunks = _BoundedCache(self._encode_chunk)

    def encode(self, text: str) -> bytes:
        ids: list[bytes] = []
        for index, part in enumerate(self._around_special.split(text)):
            if index % 2:
                ids.append(_pack_ids([self._special[part]]))
            else:
                ids.extend(map(self._chunks.__getitem__, _CHUNK.findall(part)))
        return b"".join(ids)

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join(
            [self._words[word] for word, _ in self._split(self._normalize(chunk))]
        )


class _OffsetTable:
    """Decoding table that stores all token bytes in one buffer, with an offset per token."""

    def __init__(self, file: TokenizerFile) -> None:
        settings = file.settings()
        names = {token: name for name, token in settings["model"]["vocab"].items()}
        names |= {added["id"]: added["content"] for added in settings["added_tokens"]}
        # A tokenizer without a decoder joins the raw token strings with spaces.
        self._lists_names = settings["decoder"] is None
        to_bytes = (
            (lambda name: f"{name} ".encode()) if self._lists_names else token_bytes
        )
        # Out-of-vocabulary IDs are clipped to the last entry, an empty sentinel.
        entries = [
            to_bytes(names[token]) if token in names else b""
            for token in range(max(names) + 2)
        ]
        self._buffer = np.frombuffer(b"".join(entries), np.uint8)
        self._lengths = np.array([len(entry) for entry in entries])
        self._ends = np.cumsum(self._lengths)

    def decode(self, ids: np.ndarray) -> str:
        lengths = self._lengths.take(ids, mode="clip")
        offsets = np.repeat(
            self._ends.take(ids, mode="clip") - np.cumsum(lengths), lengths
        )
        offsets += np.arange(len(offsets))
        text = self._buffer.take(offsets).tobytes().decode("utf-8", "replace")
        return text[:-1] if self._lists_names else text


# Python workers are reused across tasks, so build the lookup tables once per worker.
_text_encoder = lru_cache(maxsize=1)(_TextEncoder)
_offset_table = lru_cache(maxsize=1)(_OffsetTable)


class _BoundedCache(dict):
    """Cache that computes values on a miss and evicts all entries when full."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        value = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


def token_bytes(name: str) -> bytes:
    """Convert a token from a byte-level vocabulary to its raw bytes."""
    if SYMBOL_TO_BYTE.keys() >= set(name):
        return bytes(SYMBOL_TO_BYTE[symbol] for symbol in name)
    return name.encode()


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer_json = json.dumps(settings["pre_tokenizer"])
    is_byte_level = model["type"] == "BPE" and "ByteLevel" in pre_tokenizer_json
    if not is_byte_level or SYMBOL_TO_BYTE.keys() - model["vocab"].keys():
        raise ValueError("not a byte-level BPE tokenizer")
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported = [option for option in options if model.get(option)] + [
        option
        for option in ("single_word", "lstrip", "rstrip", "normalized")
        if any(added[option] for added in settings["added_tokens"])
    ]
    if settings["decoder"] and settings["decoder"]["type"] != "ByteLevel":
        unsupported.append("decoder")
    if '"add_prefix_space": true' in pre_tokenizer_json:
        unsupported.append("add_prefix_space")
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
