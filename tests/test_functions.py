"""Tests for time keys, text functions and exact means."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from moodtide.functions import clock, text
from moodtide.functions.means import rounded_mean
from moodtide.functions.scores import is_matrix, predicted_class
from tests.builders import MIDNIGHT, at


def evaluate(spark: SparkSession, expr: Column) -> object:
    return spark.range(1).select(expr).first()[0]


@pytest.mark.parametrize(
    ("seconds", "end"), [(-60, 0), (-30, 0), (-0.000001, 0), (0, 60), (59.999999, 60)]
)
def test_bucket_is_start_inclusive_and_labelled_by_end_time(spark, seconds, end):
    assert evaluate(spark, clock.bucket_end(F.lit(at(seconds)))) == MIDNIGHT + end


@pytest.mark.parametrize(
    "moment",
    [
        "2024-02-29 00:00:00",
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "1969-12-31 23:59:00",
    ],
)
def test_time_keys_use_utc_across_dst_transitions(spark, moment):
    seconds = F.lit(clock.epoch_seconds(moment)).cast("long")
    keys = F.array(
        clock.day_key(seconds), clock.hour_key(seconds), clock.format_datetime(seconds)
    )
    day = moment[:10].replace("-", "")
    assert evaluate(spark, keys) == [day, day + moment[11:13], moment]
    assert evaluate(spark, clock.parse_datetime(F.lit(moment))) == clock.epoch_seconds(
        moment
    )
    assert clock.day_key_from_seconds(clock.epoch_seconds(moment)) == day


def test_shift_day_uses_calendar_arithmetic():
    assert clock.shift_day("20240301", -2) == "20240228"


def test_tokenization_lowercases_and_supports_unicode(spark):
    tokens = evaluate(spark, text.tokens(F.lit("Wi-Fi at CAFÉ_9, #Чай 川!")))
    assert tokens == ["wi", "fi", "at", "café_9", "чай", "川"]


def test_sentence_splitting_preserves_punctuation(spark):
    sentences = evaluate(spark, text.sentences(F.lit(" Good... Really?!\nno end ")))
    assert sentences == ["Good...", "Really?!", "no end "]


def test_clean_strips_mentions_only_when_enabled(spark):
    # The handle and email address are synthetic test data.
    raw_text = F.lit("@ann #tea me@shop.example")
    assert evaluate(spark, text.clean(raw_text)) == "@ann tea me@shop.example"
    assert (
        evaluate(spark, text.clean(raw_text, strip_mentions=True)) == " tea me.example"
    )


@pytest.mark.parametrize(
    ("supplied", "expected"),
    [(None, ["Tea", "é"]), ([], []), (["x", None, "x"], ["x", "x"])],
)
def test_hashtags_are_extracted_from_text_only_when_list_is_null(
    spark, supplied, expected
):
    tags = text.hashtags(
        F.lit(supplied).cast("array<string>"), F.lit("#Tea#not a#b (#é) #")
    )
    assert evaluate(spark, tags) == expected


def test_predicted_class_breaks_ties_by_lowest_index(spark):
    assert evaluate(spark, predicted_class(F.lit([0.1, 0.4, 0.0, 0.4, 0.1]))) == 1


@pytest.mark.parametrize("entry", [None, float("nan"), -1.0, 1.1])
def test_is_matrix_rejects_invalid_probability(spark, entry):
    assert evaluate(spark, is_matrix(F.lit([0.0, 1.0, 0.0, 0.0, 0.0]))) is True
    assert evaluate(spark, is_matrix(F.lit([0.0, 1.0, entry, 0.0, 0.0]))) is False


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-4000, 4000), min_size=1, max_size=6))
def test_rounded_mean_rounds_half_away_from_zero(spark, half_thousandths):
    scores = spark.range(1).select(
        F.explode(F.lit([n / 2000 for n in half_thousandths]))
    )
    mean = Decimal(sum(half_thousandths)) / 2000 / len(half_thousandths)
    expected = mean.quantize(Decimal("0.001"), ROUND_HALF_UP)
    assert scores.repartition(3).agg(rounded_mean("col")).first()[0] == expected
