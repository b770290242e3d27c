"""Detect and mask PII spans in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtide.functions.columns import ColumnOrName
from moodtide.llm.pii.arrays import let, prefix_scan
from moodtide.llm.pii.candidates import (
    CERTAIN_GENERATORS,
    AMBIGUOUS_GENERATORS,
    KINDS,
    find_candidates,
)
from moodtide.llm.pii.model import SpanModel
from moodtide.llm.texts import sanitize_text

_UTF32_BYTES = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_spans(text: ColumnOrName, model: SpanModel) -> Column:
    """Return the PII spans in a text as an array of structs, sorted by position.

    Each has a `kind`, a `start` and an exclusive `end` in code points, a `score`, and `is_certain`.
    Spans from `CERTAIN_GENERATORS` are always included, with a score of 1. An ambiguous span is
    included if its probability reaches the threshold for its kind and it is not nested in another
    span; of two with the same offsets, the higher-scoring one is kept. Spans may overlap.

    A null or empty text has no spans, and long texts are not truncated. Rows are independent:
    there is no shuffle, and no Python runs on the executors.
    """

    def detect_spans(clean_text: Column) -> Column:
        certain = F.transform(
            find_candidates(clean_text, CERTAIN_GENERATORS),
            lambda span: _with_score(span, F.lit(1.0), True),
        )
        ambiguous = F.transform(
            find_candidates(clean_text, AMBIGUOUS_GENERATORS),
            lambda span: _with_score(span, model.probability(span), False),
        )
        accepted = F.filter(
            ambiguous, lambda span: span["score"] >= model.threshold(span["kind"])
        )
        return let(
            _sort_outermost_first(F.concat(certain, accepted)), _drop_nested_spans
        )

    return let(sanitize_text(text), detect_spans)


def redact(text: ColumnOrName, spans: Column) -> Column:
    """Replace each span returned by `find_spans` with a `[KIND]` mask.

    Overlapping spans share one mask, named after the first span's kind. Null texts and texts
    without spans are returned unchanged.
    """

    def apply_masks(
        pii_spans: Column, running_max_end: Column, utf32_text: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 allows constant-time indexing; `substring` on a string scans from the start.
            part = F.substring(
                utf32_text, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), part), "UTF-32")

        def build_masked_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_end, i - 1), F.lit(0))
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), mask),
            )

        suffix = slice_text(
            F.array_max(running_max_end),
            (F.length(utf32_text) / _UTF32_BYTES).cast("int"),
        )
        return F.concat(
            F.array_join(F.transform(pii_spans, build_masked_segment), ""), suffix
        )

    def redact_spans(pii_spans: Column) -> Column:
        precomputed = F.struct(
            prefix_scan(pii_spans["end"], F.greatest).alias("reach"),
            F.encode(sanitize_text(text), "UTF-32").alias("units"),
        )
        result = let(
            precomputed,
            lambda bound: apply_masks(pii_spans, bound["reach"], bound["units"]),
        )
        return F.when(F.size(pii_spans) > 0, result)

    return F.coalesce(let(spans, redact_spans), text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end`, in `KINDS` order and then by position."""

    def build_entry(span: Column) -> Column:
        label = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
            "label"
        )
        return F.struct(
            F.array_position(F.lit(list(KINDS)), span["kind"]), span["start"], label
        )

    return F.array_join(F.sort_array(F.transform(spans, build_entry))["label"], ",")


def _with_score(span: Column, score: Column, is_certain: bool) -> Column:
    span_fields = (span[name].alias(name) for name in ("kind", "start", "end"))
    return F.struct(
        *span_fields, score.alias("score"), F.lit(is_certain).alias("is_certain")
    )


def _sort_outermost_first(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        sort_key = span["start"], -span["end"], ~span["is_certain"], -span["score"]
        return F.struct(*sort_key, span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(running_max_end: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["is_certain"]
            | (i == 0)
            | (span["end"] > F.get(running_max_end, i - 1)),
        )

    return let(prefix_scan(spans["end"], F.greatest), filter_spans)
