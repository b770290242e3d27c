"""Shared utilities for text operators: text sanitization, Arrow UDFs and code point arrays."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from moodtide.functions.columns import ColumnOrName
from moodtide.session import ship_library

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

# Token ids are packed into binary values with this dtype, the usual layout of training shards.
TOKEN_ID = np.dtype("<u4")

_SLICE_ROWS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and nulls with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_text(
    func: Callable[[str], object], return_type: str, text: ColumnOrName
) -> Column:
    """Apply `func` to each text after `sanitize_text`. `return_type` is a DDL type string."""
    return map_column(func, return_type, sanitize_text(text))


def map_column(func: Callable, return_type: str, column: ColumnOrName) -> Column:
    """Apply `func` to each value of a column using an Arrow UDF."""
    ship_library(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in slice_batches(batches):
            yield pa.array([func(item) for item in values.to_pylist()], arrow_type)

    return apply(column)


def slice_batches(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Slice Arrow batches to limit how many rows are held as Python objects at once."""
    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            yield batch.slice(start, _SLICE_ROWS)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(points: np.ndarray) -> str:
    return points.astype("<u4", copy=False).tobytes().decode("utf-32-le")


def collapse_spaces(points: np.ndarray) -> np.ndarray:
    """Collapse consecutive spaces in a code point array into a single space."""
    keep_mask = points != ord(" ")
    keep_mask[1:] |= points[:-1] != ord(" ")
    keep_mask[:1] = True
    return points[keep_mask]


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to uint64 values, diffusing each input bit across the result."""
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON `content`, serialized with tasks so executors do not need the file."""

    digest: str
    content: str = field(compare=False, repr=False)

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> TokenizerFile:
        """Read the file `name` from `directory`, which defaults to `$TOKENIZER_DIR`."""
        content = Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
        return cls(hashlib.sha256(content).hexdigest(), content.decode())

    def settings(self) -> dict:
        return json.loads(self.content)
