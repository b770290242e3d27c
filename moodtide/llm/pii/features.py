"""Extract model features from a candidate span's kind, format and context."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtide.llm.pii.candidates import KINDS, is_card_number

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": "e-?mail|mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|ipv6|address|client|host|login|adresse",
    "card": "card|visa|mastercard|amex|payment|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|whatsapp|telefon|handy|t.l.phone|tel.fono",
    "national_id": "ssn|social security|tax id|taxpayer|passport",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": "token|key|secret|password|passwd|bearer|auth|passwort|contrase.a",
}
# Keywords that typically precede a number or code that is not PII.
NON_PII_CUES = (
    "order|invoice|isbn|version|build|commit|sha[0-9]*|md5|checksum|hash|serial|sku|part|model|"
    "tracking|ticket|page|pages|year|years|total|timestamp|population|ref|item|file|mac"
)

_COUNTED_CHARACTERS = (
    "[0-9]",
    "[a-z]",
    "[A-Z]",
    " ",
    "-",
    r"\.",
    ":",
    r"[(\[]",
    "[/_]",
)
_FORMAT_PATTERNS = (
    r"^\+",
    r"^\(?0",
    "^[3-6]",
    "^[0-9A-Fa-f-]+$",
    r"^\d{3}[ .-]\d{3}[ .-]\d{4}$",
    r"^\d{3}-\d\d-\d{4}$",
    r"^(?:19|20)\d\d(?:[./-]?[01]\d[./-]?[0-3]\d|-(?:19|20)\d\d)|^\d\d[./-]\d\d[./-](?:19|20)\d\d",
    "^[a-z]{2,4}_|^[A-Z]{4}[A-Z0-9]{16}$",
    "[a-z]{4}[-_][a-z]{4}|[a-z]{12}",
    r"\bdot\b",
    "(?:com|org|net|edu|gov|de|fr|es|uk|io)$",
)
_LEFT_CONTEXT_PATTERNS = ("[=:] ?[\"']?$", "[$€£#] ?$", "/$")
_RIGHT_CONTEXT_PATTERNS = (
    "^ ?(?:[%€£]|(?:kg|km|ms|bytes|usd|eur|people|views)\\b)",
    r"^[/.]\w",
)


def span_features(span: Column) -> Column:
    """Return the features of a candidate span as an array of doubles."""
    kind = span["kind"]
    value = span["value"]
    left_context = F.lower(span["before"])
    has_matching_cue = F.coalesce(
        *(
            F.when(kind == name, _ends_with_cue(left_context, cues))
            for name, cues in CUES.items()
        )
    )
    features = [
        *(kind == name for name in KINDS),
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in _COUNTED_CHARACTERS),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
        is_card_number(value),
        has_matching_cue,
        _ends_with_cue(left_context, "|".join(CUES.values())),
        _ends_with_cue(left_context, NON_PII_CUES),
        *(left_context.rlike(pattern) for pattern in _LEFT_CONTEXT_PATTERNS),
        *(F.lower(span["after"]).rlike(pattern) for pattern in _RIGHT_CONTEXT_PATTERNS),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _ends_with_cue(left_context: Column, cues: str) -> Column:
    """Return whether any of the last four words is a cue."""
    return left_context.rlike(
        f"(?<![a-z])(?:{cues})(?:[^a-z]++[a-z]++){{0,3}}[^a-z]*+$"
    )
