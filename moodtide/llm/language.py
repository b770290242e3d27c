"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its distinctive n-grams. The filters share their hash functions
and are stored by slot, with one bit per language, so a single lookup returns a bitmask of all
languages containing an n-gram. The predicted language is the one with the highest hit rate after
correcting for its filter's false positive rate.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.columns import ColumnOrName
from moodtide.llm.texts import (
    code_points,
    slice_batches,
    map_text,
    collapse_spaces,
    sanitize_text,
)
from moodtide.session import materialize, ship_library

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MAX_NGRAM_LENGTH = 4

_SPACE = ord(" ")
_CODE_POINT_LIMIT = 0x40000
# Odd multipliers: one for incremental n-gram hashing, and one per Bloom filter probe.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROBES = (0x2C1B3C6D, 0x297A2D39)
_MAX_COUNTS_PER_TASK = 2_000_000
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. Bit `i % 8` of `masks[i // 8, slot]` belongs to language `i`."""

    languages: tuple[str, ...]
    masks: np.ndarray = field(repr=False)
    false_positive_rates: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        slot_bits: int = 21,
        min_ratio: float = 0.25,
        min_rate: float = 1e-7,
        text_column: str = "text",
        language_column: str = "lang",
    ) -> LanguageFilters:
        """Count the n-grams in `examples` and build Bloom filters with `2**slot_bits` slots.

        An n-gram is distinctive for a language if its relative frequency there is at least
        `min_rate` and at least `min_ratio` times that in any other language. Without these
        thresholds, quotations and label noise would put every n-gram in every filter on a large
        corpus.

        Rows with a null language or no letters are ignored; duplicate rows are each counted.
        """
        ship_library(examples.sparkSession)
        labelled = examples.select(
            F.col(language_column).cast("string").alias("lang"),
            sanitize_text(text_column).alias("text"),
        ).filter(F.isnotnull("lang"))
        partial_counts = labelled.mapInArrow(
            _count_ngrams, "lang string, gram long, count long"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("n")),
            "grams",
        )
        totals = (
            counts.groupBy("lang")
            .sum("n")
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(
                f"{language_column} has more than {MAX_LANGUAGES} different values"
            )

        masks = np.zeros((-(-len(totals) // 8), 1 << slot_bits), np.uint8)
        fill_ratios = np.zeros(len(totals))
        if totals:
            bitmaps = _build_filter_bitmaps(
                _select_distinctive_ngrams(counts, totals, min_ratio, min_rate),
                slot_bits,
            )
            packed = np.zeros((len(totals), 1 << (slot_bits - 6)), "<i8")
            lang_indices, word_indices, bits = (
                column.to_numpy() for column in bitmaps.toArrow().columns
            )
            packed[lang_indices, word_indices] = bits
            for lang_index, row in enumerate(packed):
                slots = np.unpackbits(row.view(np.uint8), bitorder="little")
                masks[lang_index // 8] |= slots << (lang_index % 8)
                fill_ratios[lang_index] = slots.mean()
        return cls(
            tuple(lang for lang, _ in totals), masks, fill_ratios ** len(_PROBES)
        )

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of the predicted `lang` and its `score`, the corrected n-gram hit rate.

        Returns `und` and 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken by language name. Texts are never truncated. Rows are processed
        independently, with no shuffle.
        """
        return map_text(self.identify_text, "struct<lang: string, score: double>", text)

    def identify_text(self, text: str) -> tuple[str, float]:
        ngrams = ngram_hashes(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        shift = np.uint32(33 - self.masks.shape[1].bit_length())
        slots_a, slots_b = ((ngrams * np.uint32(probe)) >> shift for probe in _PROBES)
        hits = np.concatenate(
            [
                np.bincount(plane.take(slots_a) & plane.take(slots_b), minlength=256)
                @ _BYTE_TO_BITS
                for plane in self.masks
            ]
        )
        fp_rates = self.false_positive_rates
        scores = (hits[: len(fp_rates)] / len(ngrams) - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        best_index = scores.argmax()
        return self.languages[best_index], min(max(float(scores[best_index]), 0.0), 1.0)


def ngram_hashes(text: str) -> np.ndarray:
    """Return 32-bit hashes of all character n-grams of length 2 to `MAX_NGRAM_LENGTH`.

    N-grams consist of lowercased letters and word boundaries.
    """
    if not any(map(str.isalpha, text)):
        return np.zeros(0, np.uint32)
    symbols = collapse_spaces(
        _lowercase_letter_table().take(code_points(f" {text} "), mode="clip")
    )
    hashes = [symbols * _HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        prefixes = hashes[-1][:-1]
        hashes.append(
            ((prefixes ^ (prefixes >> np.uint32(15))) + symbols[length:])
            * _HASH_MULTIPLIER
        )
    return np.concatenate(hashes[1:])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a task to reduce shuffle volume for frequent n-grams."""
    buffered: dict[str, list[pa.Table]] = defaultdict(list)

    def flush() -> Iterator[pa.RecordBatch]:
        while buffered:
            lang, tables = buffered.popitem()
            by_ngram = pa.concat_tables(tables).group_by("gram", use_threads=False)
            sums = by_ngram.aggregate([("count", "sum")])
            columns = (
                pa.repeat(lang, len(sums)),
                sums["gram"].cast("int64"),
                sums["count_sum"],
            )
            yield from pa.table(list(columns), ["lang", "gram", "count"]).to_batches()

    for batch in slice_batches(batches):
        ngrams_by_lang = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            ngrams_by_lang[lang].append(ngram_hashes(text))
        for lang, hash_arrays in ngrams_by_lang.items():
            unique_ngrams, counts = np.unique(
                np.concatenate(hash_arrays), return_counts=True
            )
            buffered[lang].append(pa.table({"gram": unique_ngrams, "count": counts}))
        if (
            sum(len(table) for tables in buffered.values() for table in tables)
            > _MAX_COUNTS_PER_TASK
        ):
            yield from flush()
    yield from flush()


def _select_distinctive_ngrams(
    counts: DataFrame, totals: list, min_ratio: float, min_rate: float
) -> DataFrame:
    """Return each `gram` paired with the index of every `language` it is distinctive for."""
    lang_index = (
        F.array_position(F.lit([lang for lang, _ in totals]), F.col("lang")) - 1
    ).cast("int")
    rate = F.col("n") / F.get(F.lit([float(total) for _, total in totals]), lang_index)
    rates = counts.select("gram", lang_index.alias("language"), rate.alias("rate"))
    return (
        rates.filter(F.col("rate") >= min_rate)
        .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") >= min_ratio * F.col("highest"))
    )


def _build_filter_bitmaps(distinctive_ngrams: DataFrame, slot_bits: int) -> DataFrame:
    """Pack the filters into 64-bit words, so the output is bounded regardless of corpus size."""
    slots = [
        F.shiftright(F.col("gram") * probe % 2**32, 32 - slot_bits) for probe in _PROBES
    ]
    return (
        distinctive_ngrams.select("language", F.explode(F.array(*slots)).alias("slot"))
        .groupBy("language", F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits"))
    )


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a lookup table mapping letters and marks to lowercase, and all else to a space."""
    symbols = [
        (
            ord(chr(codepoint).lower()[0])
            if unicodedata.category(chr(codepoint))[0] in "LM"
            else _SPACE
        )
        for codepoint in range(_CODE_POINT_LIMIT)
    ]
    return np.array(symbols, np.uint32)
