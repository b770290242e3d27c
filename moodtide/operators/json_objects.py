"""Strict parsing of text that should hold exactly one JSON object."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from moodtide import schemas
from moodtide.operators.relational import with_column_no_pushdown

_OPTIONS = {"allowSingleQuotes": "false", "timeZone": "UTC"}
# The field name is randomized so that input cannot spoof the wrapper below.
_SENTINEL = f"seal_{secrets.token_hex(8)}"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, schema: StructType
) -> DataFrame:
    """Parse `json_col` into the struct `output_col`, or null unless it is one complete object.

    Missing fields and fields of the wrong type are null. On its own, `from_json` reports type
    mismatches and syntax errors the same way and ignores trailing content. Wrapping the text in an
    array that ends with a sentinel distinguishes these cases in a single pass.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), json_col, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    entry_schema = StructType(
        [*schema, *schemas.record(**{_SENTINEL: schemas.BOOLEAN})]
    )
    parsed = F.from_json(
        wrapped, schemas.record(**{_SENTINEL: ArrayType(entry_schema)}), _OPTIONS
    )
    entries = F.when(~_has_bare_infinity(F.col(json_col)), parsed[_SENTINEL])
    is_complete = (F.size(output_col) == 2) & F.get(output_col, 1)[_SENTINEL]
    return with_column_no_pushdown(df, output_col, entries).withColumn(
        output_col, F.when(is_complete, F.get(output_col, 0).dropFields(_SENTINEL))
    )


def _has_bare_infinity(text: Column) -> Column:
    """Detect unquoted `Infinity` or `INF`, which the parser option allowing NaN also accepts."""
    has_infinity_text = text.contains("Infinity") | text.contains("INF")
    unquoted_text = F.regexp_replace(text, _JSON_STRING, "")
    return F.when(has_infinity_text, unquoted_text.contains("I")).otherwise(False)
