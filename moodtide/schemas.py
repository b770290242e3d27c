"""Explicit schemas for all input and stored data. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# A stored mean score: three decimal places, in the range [-2, 2].
SCORE = DecimalType(4, 3)
# The probabilities of the five classes, from very negative to very positive.
MATRIX = ArrayType(DOUBLE)


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


POST = record(
    id=LONG,
    text=STRING,
    lang=STRING,
    is_retweet=BOOLEAN,
    hashtags=ArrayType(STRING),
    ts=TIMESTAMP,
    author_id=LONG,
)
TRACK = record(track_id=LONG, keyword=STRING)
DELETION_NOTICE = record(post_id=LONG, ts=TIMESTAMP)

SENTENCE = record(text=STRING, index=INT, matrix=MATRIX)
# The JSON payload of a message.
SCORED_POST = record(
    id=LONG,
    keyword=STRING,
    text=STRING,
    tags=ArrayType(STRING),
    sentiment=DOUBLE,
    weighted=DOUBLE,
    sentences=ArrayType(SENTENCE),
)
# A message's position in the log. These fields, in this order, form the arrival sort key.
ARRIVAL = record(arrived_at=TIMESTAMP, shard=LONG, shard_offset=LONG)
MESSAGE = StructType([*record(key=STRING, value=STRING, ts=TIMESTAMP), *ARRIVAL])

HISTORY = record(
    keyword=STRING,
    day=STRING,
    timestamp=LONG,
    sentiment=SCORE,
    weighted=SCORE,
    count=INT,
)
CURRENT = record(keyword=STRING, sentiment=SCORE, weighted=SCORE, count=INT)
ARCHIVE = record(day=STRING, timestamp=STRING, id=LONG, keyword=STRING, text=STRING)

PREDICTION = record(post_id=LONG, scored_at=TIMESTAMP, matrices=ArrayType(MATRIX))
RATED_SENTENCE = record(sentence_id=LONG, text=STRING, rating=INT, subset=STRING)
LEXICON = record(word=STRING, weight=INT)
CLASS_PROBABILITIES = record(total=LONG, matrix=MATRIX)

VECTOR = ArrayType(DOUBLE)
# Component schemas for the model that parses sentences and classifies their parse trees.
TREE_MODEL = {
    "words": record(word=STRING, tag=STRING, lemma=STRING),
    "rules": record(
        priority=LONG, left_tag=STRING, right_tag=STRING, parent_tag=STRING
    ),
    "vectors": record(lemma=STRING, vector=VECTOR),
    "units": record(unit=LONG, bias=DOUBLE, linear=VECTOR, tensor=ArrayType(VECTOR)),
    "classes": record(index=LONG, bias=DOUBLE, linear=VECTOR),
}
