"""Detect licence notices with a positional inverted index, using only Spark built-in functions.

For each template, the index stores the words with the highest inverse document frequency (IDF)
across templates, and their positions. Only those words are looked up. A word at position `p` in
the text and `q` in a template votes for that template starting at `p - q`, so postings intersect
by relative position. A candidate start matches if it has enough votes and all of the template's
key phrases appear verbatim.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide.llm.license_templates import BASE_PHRASES, FUNCTION_WORDS, NOTICES
from moodtide.llm.texts import sanitize_text
from moodtide.operators.relational import MAX_BROADCAST_BYTES, with_column_no_pushdown

Template = tuple[str, str]

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A template's postings, including those for its key phrases, must fit in one 64-bit mask.
_RARE_WORDS_PER_TEMPLATE = 32
_MAX_KEY_PHRASES = 30
_POSTING = (
    "word string, template int, place int, bit long, phrase array<string>, phrase_offset int, "
    "notice struct<label string, is_base boolean, required long, weights array<double>>"
)
_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[Template] = NOTICES,
    base_phrases: Sequence[Template] = BASE_PHRASES,
    min_coverage: float = 0.5,
    slop: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with the licences detected in its text.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. A
    template matches if all its key phrases are present and at least `min_coverage` of its rare
    words, by weight, appear within `slop` words of their expected positions.

    Returns `doc_id`, `n_words`, the sorted `labels` of all matches and the highest coverage as
    `score`. For `base_phrases` only, it also returns `base_labels`, the match count `n_base`, and
    the zero-based word positions of the first and last match as `first_word` and `last_word`.

    A null or empty text has no words, no labels, null positions and a score of 0. Texts are never
    truncated. Rows with the same id and text are deduplicated; null is treated as a regular id.
    """
    postings = list(_generate_postings(base_phrases, notices))
    texts = documents.select(
        F.col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    context_radius = max(
        (len(posting["phrase"] or ()) for posting in postings), default=0
    )
    hits = _extract_rare_words(
        texts, sorted({posting["word"] for posting in postings}), context_radius
    )
    candidates = _aggregate_votes(
        hits.join(_build_index(texts.sparkSession, postings), "word", "left")
    )
    return _summarize_matches(_with_coverage(candidates, slop), min_coverage)


def _extract_rare_words(
    texts: DataFrame, indexed_words: list[str], context_radius: int
) -> DataFrame:
    """Return a row per indexed word hit with its context, or one null hit for texts with none."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = with_column_no_pushdown(
        texts, "words", F.regexp_extract_all(lowercased, F.lit(WORD), 0)
    )
    words = F.col("words")

    def build_hit(word: Column, position: Column) -> Column:
        n_preceding = F.least(position, F.lit(context_radius))
        # Inside a lambda, `slice` would copy the whole array for every hit.
        context_indices = F.sequence(position - n_preceding, position + context_radius)
        context = F.transform(context_indices, lambda index: F.get(words, index))
        hit = F.struct(
            word.alias("word"),
            position.alias("position"),
            n_preceding.alias("before"),
            context.alias("context"),
        )
        return F.when(word.isin(indexed_words), hit)

    return tokenized.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.size(words).cast("long").alias("n_words"),
        F.array_compact(F.transform(words, build_hit)).alias("hits"),
    ).select(*_DOCUMENT_COLUMNS, F.inline_outer("hits"))


def _aggregate_votes(hits: DataFrame) -> DataFrame:
    """Aggregate hits into `found` and `verified` posting bitmasks per text, template and start."""
    actual_phrase = F.slice(
        "context", F.col("before") - F.col("phrase_offset") + 1, F.size("phrase")
    )
    has_phrase = F.when(
        F.col("before") >= F.col("phrase_offset"), actual_phrase == F.col("phrase")
    )
    start = (F.col("position") - F.col("place")).cast("long")
    return hits.groupBy(
        *_DOCUMENT_COLUMNS, "template", "notice", start.alias("start")
    ).agg(
        F.bit_or("bit").alias("found"),
        F.bit_or(F.when(has_phrase, F.col("bit"))).alias("verified"),
    )


def _with_coverage(candidates: DataFrame, slop: int) -> DataFrame:
    """Merge votes within `slop` words and add `coverage`, null if a key phrase is missing."""
    window = (
        Window.partitionBy(*_DOCUMENT_COLUMNS, "template")
        .orderBy("start")
        .rangeBetween(-slop, slop)
    )
    merged = candidates.repartition(*_DOCUMENT_COLUMNS).withColumns(
        {
            "found": F.bit_or("found").over(window),
            "phrases": F.bit_or("verified").over(window),
        }
    )
    hit_weights = F.transform(
        "notice.weights", lambda weight, bit: weight * F.getbit("found", bit)
    )
    coverage = F.round(
        F.aggregate(hit_weights, F.lit(0.0), lambda acc, weight: acc + weight), 9
    )
    return merged.withColumn(
        "coverage", F.when(F.col("phrases") == F.col("notice.required"), coverage)
    )


def _summarize_matches(candidates: DataFrame, min_coverage: float) -> DataFrame:
    is_match = F.col("coverage") >= min_coverage
    is_base = F.col("notice.is_base") & (F.col("verified") == F.col("notice.required"))

    def collect_labels(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("notice.label"))))

    summary = candidates.groupBy(*_DOCUMENT_COLUMNS).agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("start"))).alias("first_word"),
        F.max(F.when(is_base, F.col("start"))).alias("last_word"),
        collect_labels(is_base).alias("base_labels"),
        collect_labels(is_base | is_match).alias("labels"),
        F.max(F.when(is_match, F.col("coverage")).otherwise(0.0)).alias("score"),
    )
    return summary.drop("text_hash")


def _build_index(spark: SparkSession, postings: list[dict]) -> DataFrame:
    """Build the postings DataFrame from a JSON literal, so reading it needs no Python worker."""
    postings_json = json.dumps(postings)
    rows = F.from_json(F.lit(postings_json), f"array<struct<{_POSTING}>>")
    index = spark.range(1, numPartitions=1).select(F.inline(rows))
    return (
        F.broadcast(index)
        if len(postings_json) <= MAX_BROADCAST_BYTES
        else index.hint("merge")
    )


def _generate_postings(
    base_phrases: Sequence[Template], notices: Sequence[Template]
) -> Iterator[dict]:
    templates = [(label, *_parse(text)) for label, text in (*base_phrases, *notices)]
    doc_frequencies = Counter(word for _, words, _ in templates for word in set(words))

    def compute_idf(word: str) -> float:
        is_stop_word = word in FUNCTION_WORDS or word.isdigit() or len(word) == 1
        return (
            0.0
            if is_stop_word
            else math.log(1 + len(templates) / doc_frequencies[word])
        )

    for template_id, (label, words, phrases) in enumerate(templates):
        idfs = [compute_idf(word) for word in words]
        # Anchor each key phrase on its highest-IDF word, which triggers the phrase check.
        anchors = {max(phrase, key=idfs.__getitem__): phrase for phrase in phrases}
        if not 0 < len(anchors) <= _MAX_KEY_PHRASES or not all(
            idfs[i] for i in anchors
        ):
            raise ValueError(
                f"{label} needs 1 to {_MAX_KEY_PHRASES} key phrases with a rare word"
            )
        top_positions = sorted(range(len(words)), key=idfs.__getitem__)[
            -_RARE_WORDS_PER_TEMPLATE:
        ]
        positions = sorted(
            {*anchors, *(position for position in top_positions if idfs[position])}
        )
        total_idf = sum(idfs[position] for position in positions)
        notice = {
            "label": label,
            "is_base": template_id < len(base_phrases),
            "required": sum(1 << positions.index(position) for position in anchors),
            "weights": [idfs[position] / total_idf for position in positions],
        }
        for bit, position in enumerate(positions):
            phrase = anchors.get(position)
            yield {
                "word": words[position],
                "template": template_id,
                "place": position,
                "bit": 1 << bit,
                "phrase": phrase and [words[i] for i in phrase],
                "phrase_offset": phrase and position - phrase.start,
                "notice": notice,
            }


def _parse(template_text: str) -> tuple[list[str], list[range]]:
    """Parse a template into its words and the position ranges of its key phrases."""
    words: list[str] = []
    phrases = []
    for index, part in enumerate(re.split("[{}]", template_text.translate(_TO_LOWER))):
        start = len(words)
        words += re.findall(WORD, part)
        if index % 2:
            phrases.append(range(start, len(words)))
    return words, phrases
