"""Regex patterns that generate candidate PII spans.

`CERTAIN_GENERATORS` match the standard formats and validate them by rule. `AMBIGUOUS_GENERATORS`
favour recall; their spans may overlap and are scored by the model. Quantifiers are possessive or
bounded and matches are anchored to the start of a character run, so long runs take linear time and
do not grow the stack.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtide.llm.pii.arrays import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CONTEXT_CHARACTERS = 40

_MAILBOX = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_IPV4_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
_START = "(?<![0-9A-Za-z])"
_END = "(?![0-9A-Za-z]|[.:-][0-9])"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping `pattern` matches that pass `check`.

    `hint` is a much cheaper prefilter that lets most texts skip the search. Every match of
    `pattern` contains a match of `hint`.
    """

    kind: str
    pattern: str
    hint: str = "[0-9]"
    check: Callable[[Column], Column] | None = None


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_card_number(value: Column) -> Column:
    """Return whether `value` has 13 to 19 digits that pass the Luhn check."""

    def luhn_term(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (i % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    def is_valid(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(extract_digits(value), is_valid)


CERTAIN_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        hint="@",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        check=lambda value: value.rlike(rf"^(?:{_IPV4_OCTET}\.){{3}}{_IPV4_OCTET}$"),
    ),
    CandidateGenerator("card", "[0-9](?:[ -]?[0-9])++", check=is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
)

AMBIGUOUS_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?<!{_MAILBOX}){_MAILBOX}++(?: ?[\[(]at[\])] ?| at ){_DOMAIN_LABEL}"
        rf"(?:(?: ?[\[(]dot[\])] ?| dot |\.){_DOMAIN_LABEL})++",
        hint=r"[ \[(](?:at[\])]|dot[ \])])",
    ),
    CandidateGenerator(
        "ip",
        f"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{{0,4}}+:){{2,7}}[0-9A-Fa-f]{{1,4}}{_END}",
    ),
    CandidateGenerator(
        "card",
        rf"{_START}\d{{4}}(?:\d{{9,15}}|(?:[ .-]\d{{4}}){{3}}|[ .-]\d{{6}}[ .-]\d{{5}}){_END}",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9A-Za-z.+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)"
        rf"\d{{2,4}}[ .-]?\d{{2,4}}(?:[ .-]\d\d){{0,2}}{_END}",
    ),
    CandidateGenerator("national_id", rf"{_START}\d{{3}}[ -]?\d\d[ -]?\d{{4}}{_END}"),
    CandidateGenerator(
        "iban",
        rf"{_START}[A-Z]{{2}}\d\d(?: ?[A-Z\d]{{4}}){{2,7}}(?: ?\d{{1,3}})?{_END}",
    ),
    CandidateGenerator("secret", r"(?<![\w-])(?=[A-Za-z_-]*+\d)[\w-]{20,}+"),
)


def find_candidates(text: Column, generators: Sequence[CandidateGenerator]) -> Column:
    """Return the candidate spans from all `generators` as an array of structs.

    Each has a `kind`, a `start` and an exclusive `end` in code points, its `value`, and the context
    `before` and `after` it. The context stops at adjacent matches of the same generator.
    """
    hints = list(dict.fromkeys(generator.hint for generator in generators))

    def find_spans_for_hint(hint: str) -> Column:
        spans = [
            _match_spans(text, generator)
            for generator in generators
            if generator.hint == hint
        ]
        return F.when(text.rlike(hint), F.concat(*spans)).otherwise(F.array())

    return F.concat(*map(find_spans_for_hint, hints))


def _match_spans(text: Column, generator: CandidateGenerator) -> Column:
    """Return the spans matched by one generator.

    Spark's regex functions do not report match offsets, so these are computed as a running sum of
    the match and gap lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.substring(gaps[i], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS).alias(
                    "before"
                ),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARACTERS).alias("after"),
            )

        lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(lengths, operator.add), build_span)

    def build_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, generator.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    spans = let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_spans)
    if generator.check:
        return F.filter(spans, lambda span: generator.check(span["value"]))
    return spans
