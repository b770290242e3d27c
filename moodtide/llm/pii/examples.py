"""Synthetic training sentences for the default model, used for corpora without labelled spans.

All values are random. In a template, `#` is a digit, `%` a hexadecimal digit, `^` an uppercase
letter, `*` a letter or digit, `~` an uppercase letter or digit and `&` a word; any other character
is a literal.
"""

from __future__ import annotations

import json
import string
from functools import lru_cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.pii.model import SpanModel

_FILLER_WORDS = (
    "about after again around before between garden river mountain window little yellow morning "
    "people because always never simple travel winter market the of and to in was der die und le la"
).split()
_PLACEHOLDER_VALUES = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
    "~": string.ascii_uppercase + string.digits,
    "&": _FILLER_WORDS,
}

# For each kind: unambiguous templates, ambiguous templates that need a prefix, and prefixes.
_PII_TEMPLATES = {
    "email": (
        ("&.& [at] & [dot] com", "&(at)&.org", "&## at & dot net", "& (at) & (dot) de"),
        ("& at & dot co dot uk", "& at & dot com"),
        ("email: ", "write to ", "contact ", "reach me via "),
    ),
    "ip": (
        (
            "2001:db8:%%%%:%%%%:%%%%:%%%:%%%%:%%%%",
            "2001:db8::%%%%:%%",
            "fe80::%%%%:%%%%:%%%%:%%%%",
        ),
        ("2001:db8::%",),
        ("IP ", "client address ", "login from ", "host="),
    ),
    "card": (
        (
            "4###.####.####.####",
            "5### #### #### ####",
            "4###-####-####-####",
            "37## ###### #####",
        ),
        ("4" + "#" * 15, "5" + "#" * 15, "3" + "#" * 14),
        (
            "card ",
            "Visa: ",
            "credit card number ",
            "Kreditkarte ",
            "carte ",
            "tarjeta ",
        ),
    ),
    "phone": (
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+1 (###) ###-####",
            "0# ## ## ## ##",
        ),
        (
            "##########",
            "### ####",
            "0## ########",
            "0###/#######",
            "### ### ###",
            "###-####",
        ),
        ("phone: ", "call me on ", "Tel. ", "mobile ", "fax ", "Telefon ", "teléfono "),
    ),
    "national_id": (
        ("###-##-####",),
        ("#########", "### ## ####"),
        ("SSN ", "social security number: ", "tax id ", "passport no. "),
    ),
    "iban": (
        (
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "ES## #### #### #### #### ####",
        ),
        ("NL##^^^^##########", "BE## #### #### ####"),
        ("IBAN ", "bank account: ", "transfer to ", "Konto "),
    ),
    "secret": (
        ("sk_#" + "*" * 31, "tok_#" + "*" * 35, "^^^^#" + "~" * 15),
        ("%" * 40, "%" * 32, "#" + "*" * 23, "#" + "*" * 43, "#" + "~" * 39),
        ('token = "', "api_key=", "password: ", "Bearer ", "SECRET = '", "the key is "),
    ),
}

_NON_PII_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "2#/0#/20##",
        "20##0#1#",
        "19##-20##",
        "1#:3#:4#",
        "0#:1#:2#:###",
    ),
    *("#" * length for length in (6, 7, 8, 9, 10, 13, 14, 16, 18)),
    *(
        "### ###",
        "## ### ###",
        "###.###.###",
        "####.##",
        "##.##.####",
        "###-###",
        "####-####",
    ),
    *(
        "978##########",
        "^^##^^^^####",
        "%%:%%:%%:%%:%%:%%",
        "%" * 40,
        "%" * 32,
        "%" * 64,
    ),
    *("%%%%%%%%-%%%%-4%%%-a%%%-%%%%%%%%%%%%", "&-&-&-&-20##", "&_&_&_&_v#", "&&&&&#"),
    *("& at & dot &", "& at the dot on"),
)
_NON_PII_PREFIXES = (
    *(
        "order ",
        "invoice no. ",
        "ISBN ",
        "version ",
        "commit ",
        "sha256: ",
        "serial ",
        "ticket #",
    ),
    *(
        "tracking number ",
        "total $",
        "timestamp=",
        "part ",
        "checksum = '",
        "example.org/",
    ),
)
_NON_PII_SUFFIXES = ("", "", "", ".", " kg", " people", " EUR", ".html")
_EXAMPLES_SCHEMA = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"


@lru_cache(maxsize=1)
def default_model(spark: SparkSession) -> SpanModel:
    """Fit a model on the synthetic examples. The result is deterministic and cached per session."""
    return SpanModel.fit(generate_examples(spark, 4000, seed=0))


def generate_examples(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate `text` examples, half with PII labelled in `spans` and half with a hard negative."""
    rng = Random(seed)
    rows = [
        (_generate_pii_example if i % 2 else _generate_non_pii_example)(rng)
        for i in range(count)
    ]
    literal = F.from_json(F.lit(json.dumps(rows)), _EXAMPLES_SCHEMA)
    return spark.range(1, numPartitions=1).select(F.inline(literal))


def _generate_pii_example(rng: Random) -> dict:
    kind = rng.choice(list(_PII_TEMPLATES))
    unambiguous, ambiguous, prefixes = _PII_TEMPLATES[kind]
    template = rng.choice(unambiguous + ambiguous)
    value = _fill_template(template, rng)
    needs_prefix = template in ambiguous
    if kind == "card" and rng.random() < 0.7:
        value = _with_check_digit(value[:-1])
        needs_prefix = False
    left_context = _fill_template("& & & ", rng)
    if needs_prefix or rng.random() < 0.4:
        left_context += rng.choice(prefixes)
    text = (
        left_context
        + value
        + _fill_template(rng.choice((" & &", ". &", '" &', "")), rng)
    )
    span = {
        "kind": kind,
        "start": len(left_context),
        "end": len(left_context) + len(value),
    }
    return {"text": text, "spans": [span]}


def _generate_non_pii_example(rng: Random) -> dict:
    prefix = rng.choice(_NON_PII_PREFIXES) if rng.random() < 0.5 else ""
    value = _fill_template(rng.choice(_NON_PII_TEMPLATES), rng) + rng.choice(
        _NON_PII_SUFFIXES
    )
    return {
        "text": _fill_template("& & & ", rng)
        + prefix
        + value
        + _fill_template(" &", rng),
        "spans": [],
    }


def _fill_template(template: str, rng: Random) -> str:
    return "".join(rng.choice(_PLACEHOLDER_VALUES.get(char, char)) for char in template)


def _with_check_digit(value: str) -> str:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    total = sum(sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits))
    return f"{value}{-total % 10}"
