"""Tests that validate fitted models against held-out data or brute-force solutions."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtide.models import forecast, trained
from moodtide.models.evaluation import rated_examples
from moodtide.models.rhythms import cluster_rhythms
from moodtide.models.trained import TrainedModel
from moodtide.models.word_weights import learn_word_weights
from moodtide.operators.segments import segment_by_change_points
from moodtide.plans.history.trends import sentiment_change_points
from moodtide.plans.learning import sentences, volumes
from moodtide.sources.datasets import read_table
from tests.builders import at, minute, collect_sorted_rows, table
from tests.comparison import run_query

USABLE_RATINGS = "rated_sentences WHERE text IS NOT NULL AND rating BETWEEN 0 AND 4"


def read_metrics(output_dir):
    return json.loads((output_dir / "figures.json").read_text())


def test_trained_model_on_held_out_ratings(spark, any_dir, data_dir, tmp_path):
    results = collect_sorted_rows(
        sentences.train_sentence_model(spark, any_dir, str(tmp_path))
    )
    test_labels = run_query(
        any_dir, f"SELECT sentence_id, rating FROM {USABLE_RATINGS} AND subset = 'test'"
    )
    assert [row[:2] for row in results] == sorted(test_labels)
    for _, _, prediction, *probabilities in results:
        assert sum(probabilities) == pytest.approx(1) and min(probabilities) >= 0
        assert prediction == np.argmax(probabilities)
    if any_dir == data_dir:
        metrics = read_metrics(tmp_path)
        assert metrics["accuracy"] == pytest.approx(
            mean(row[1] == row[2] for row in results)
        )
        assert metrics["accuracy"] > 0.7 > 0.4 > metrics["commonest_class"]


def test_reloaded_model_handles_negation_and_contrast(spark, data_dir, tmp_path):
    examples = rated_examples(read_table(spark, data_dir, "rated_sentences"), "train")
    model = TrainedModel.fit(examples)
    model.save(spark, str(tmp_path / "model"))
    texts = [
        "Tea is good",
        "Tea is not good",
        "Tea was great but the service is awful",
        "",
        "zzz",
    ]
    input_df = spark.range(1).select(F.posexplode(F.lit(texts)).alias("place", "text"))
    predictions = collect_sorted_rows(
        TrainedModel.load(spark, str(tmp_path / "model")).classify(input_df)
    )
    assert predictions == collect_sorted_rows(model.classify(input_df))
    good, negated, contrasted, blank, unseen = (
        np.dot(row[2], range(-2, 3)) for row in predictions
    )
    assert good > 0.5 > 0 > max(negated, contrasted)
    assert blank == unseen


def test_rare_term_affects_prediction_when_vocabulary_exceeds_feature_count(
    spark, monkeypatch
):
    monkeypatch.setattr(trained, "N_FEATURES", 16)
    rows = [(f"word{i}", 2) for i in range(40)] * 2 + [("rarest", 4)]
    model = TrainedModel.fit(spark.createDataFrame(rows, "text string, label int"))
    probs_by_text = dict(
        collect_sorted_rows(
            model.classify(spark.createDataFrame(rows, ["text"])), "text", "matrix"
        )
    )
    assert probs_by_text["rarest"][4] > 1.5 * median(
        probs[4] for probs in probs_by_text.values()
    )


def test_distilled_model_on_temporal_holdout(spark, any_dir, data_dir, tmp_path):
    results = collect_sorted_rows(
        sentences.distill_sentence_model(spark, any_dir, output=str(tmp_path))
    )
    test_labels = run_query(
        any_dir,
        """SELECT shard, shard_offset, position, entry.index FROM ${published_sentences}
           WHERE ts >= '2024-02-29 22:00:00'
             AND entry.text IS NOT NULL AND entry.index BETWEEN 0 AND 4""",
    )
    assert [row[:4] for row in results] == sorted(test_labels)
    if any_dir == data_dir:
        metrics = read_metrics(tmp_path)
        assert metrics["accuracy"] == pytest.approx(
            mean(row[3] == row[4] for row in results)
        )
        assert metrics["accuracy"] > 0.5 and metrics["within_one"] > 0.9


def test_learned_scores_correlate_with_external_model(
    spark, any_dir, data_dir, tmp_path
):
    results = collect_sorted_rows(
        sentences.learned_post_scores(spark, any_dir, str(tmp_path))
    )
    counts = run_query(
        any_dir,
        """WITH texts AS ${english_originals}
           SELECT id, coalesce(sentence_count, 0)
           FROM texts LEFT JOIN ${text_scores} USING (text)""",
    )
    assert [row[:2] for row in results] == sorted(counts)
    for _, sentence_count, *scores in results:
        assert all(
            abs(score) <= 2 if sentence_count else score is None for score in scores
        )
    if any_dir == data_dir:
        external_scores = defaultdict(list)
        predictions = run_query(
            any_dir, "SELECT post_id, weighted FROM ${checked_predictions}"
        )
        for post_id, score in predictions:
            external_scores[post_id].append(score)
        pairs = [
            (row[3], score) for row in results for score in external_scores[row[0]]
        ]
        correlation = np.corrcoef(
            [pair for pair in pairs if None not in pair], rowvar=False
        )[0, 1]
        assert read_metrics(tmp_path)["correlation"] == pytest.approx(correlation)
        assert correlation > 0.75


def exact_word_weights(data_dir):
    examples = run_query(
        data_dir, f"SELECT text, rating FROM {USABLE_RATINGS} AND subset = 'train'"
    )
    term_counts = [Counter(re.findall(r"\w+", text.lower())) for text, _ in examples]
    doc_freq = Counter(word for counts in term_counts for word in counts)
    vocabulary = sorted(word for word in doc_freq if doc_freq[word] >= 5)
    if not vocabulary:
        return []
    x = np.array(
        [[counts[word] for word in vocabulary] for counts in term_counts], float
    )
    y = np.array([rating - 2 for _, rating in examples])
    weights = np.linalg.solve(x.T @ x + 10 * np.eye(len(vocabulary)), x.T @ y)
    return [
        (word, doc_freq[word], pytest.approx(w, abs=0.01))
        for word, w in zip(vocabulary, weights)
    ]


def test_learned_word_weights_match_ridge_regression_solution(spark, any_dir):
    learned = sentences.learn_lexicon(spark, any_dir)
    assert collect_sorted_rows(
        learned, "word", "sentences", "weight"
    ) == exact_word_weights(any_dir)
    lexicon_weights = dict(run_query(any_dir, "SELECT word, weight FROM lexicon"))
    assert all(
        lexicon_weights.get(row.word) == row.lexicon_weight for row in learned.collect()
    )


def test_word_weights_match_when_vocabulary_exceeds_direct_solver_limit(spark, odd_dir):
    examples = rated_examples(read_table(spark, odd_dir, "rated_sentences"), "train")
    assert collect_sorted_rows(
        learn_word_weights(examples, common_words=8)
    ) == exact_word_weights(odd_dir)


def test_clusters_keywords_by_hourly_profile(spark, any_dir, data_dir, tmp_path):
    volume = defaultdict(lambda: np.zeros(24))
    for keyword, hour, count in run_query(
        any_dir, "SELECT keyword, hour, count FROM ${history_hours}"
    ):
        volume[keyword][hour % 24] += count
    results = collect_sorted_rows(
        volumes.keyword_rhythm_clusters(spark, any_dir, str(tmp_path / "clusters"))
    )
    totals = sorted(
        (keyword, counts.sum()) for keyword, counts in volume.items() if counts.any()
    )
    assert [row[:2] for row in results] == totals
    if not results:
        return

    profiles = np.array([volume[keyword] / count for keyword, count, _, _ in results])
    clusters = np.array([row[2] for row in results])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(clusters)
    assert [row[3] for row in results] == pytest.approx(distances.min(axis=1))
    stored = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "clusters")), "cluster", "mean"
    )
    assert np.array([profile for _, profile in stored]) == pytest.approx(centroids)
    if any_dir == data_dir:
        assert (distances.min(axis=1) ** 2).mean() < 0.55 * profiles.var(axis=0).sum()


def test_cluster_count_is_limited_by_distinct_profiles(spark):
    rows = [minute(60 * (n % 2), "0", n + 1, f"keyword {n}") for n in range(6)]
    keywords = cluster_rhythms(table(spark, "keyword_history", rows)).keywords
    cluster_sizes = keywords.groupBy("cluster", "distance").count()
    assert collect_sorted_rows(cluster_sizes, "distance", "count") == [(0, 3), (0, 3)]


def test_forecast_is_median_of_same_and_adjacent_hours_of_day(
    spark, any_dir, data_dir, tmp_path
):
    counts = defaultdict(dict)
    for keyword, hour, count in run_query(
        any_dir, "SELECT keyword, hour, count FROM ${history_hours}"
    ):
        counts[keyword][hour] = count
    start = (
        max(
            (hour for hourly_counts in counts.values() for hour in hourly_counts),
            default=0,
        )
        - 23
    )
    expected = []
    for keyword, hourly_counts in sorted(counts.items()):
        history = {
            hour: hourly_counts.get(hour, 0)
            for hour in range(min(hourly_counts), start)
        }
        for hour in range(start, start + 24) if history else ():
            window_counts = [
                history[h] for h in history if (h - hour) % 24 in (23, 0, 1)
            ]
            baseline = pytest.approx(mean(history.values()))
            hour_key = f"{at(3600 * hour, 0):%Y%m%d%H}"
            prediction = median(window_counts) if window_counts else baseline
            expected.append(
                (keyword, hour_key, hourly_counts.get(hour, 0), baseline, prediction)
            )
    assert (
        collect_sorted_rows(volumes.volume_forecast(spark, any_dir, str(tmp_path)))
        == expected
    )
    if any_dir == data_dir:
        errors = read_metrics(tmp_path)
        assert errors["forecast_error"] < 0.7 * min(
            errors["baseline_error"], errors["zero_error"]
        )


def test_forecast_uses_history_older_than_one_month(spark):
    old_rows = [minute(-60 * hour, "0", 6) for hour in range(24 * 19 + 1, 24 * 40 + 1)]
    history = table(spark, "keyword_history", [*old_rows, minute(23 * 60)])
    assert collect_sorted_rows(forecast.backtest(history), "forecast") == [(6.0,)] * 24


def test_forecast_falls_back_to_keyword_mean_for_unseen_hours(spark):
    rows = [minute(-60, "0", 8), minute(23 * 60, "0", 1000)]
    predictions = collect_sorted_rows(
        forecast.backtest(table(spark, "keyword_history", rows)), "forecast"
    )
    assert predictions == [(8.0,)] * 24


def brute_force_segments(hours):
    def split_gain(split):
        (n1, m1), (n2, m2) = summarize(hours[:split]), summarize(hours[split:])
        return Fraction(n1 * n2, n1 + n2) * (m1 - m2) ** 2

    def summarize(segment):
        count = sum(hour[1] for hour in segment)
        return count, Fraction(sum(hour[2] for hour in segment)) / count

    split = max(range(6, len(hours) - 5), key=split_gain, default=None)
    if split and split_gain(split) > 5:
        return brute_force_segments(hours[:split]) + brute_force_segments(hours[split:])
    count, segment_mean = summarize(hours)
    return [
        (
            hours[0][0],
            hours[-1][0],
            len(hours),
            count,
            pytest.approx(float(segment_mean)),
        )
    ]


def test_change_points_match_brute_force(spark, any_dir):
    series = defaultdict(list)
    for keyword, *hour in run_query(
        any_dir,
        """SELECT keyword, strftime(to_timestamp(timestamp), '%Y%m%d%H'), sum(count),
                  sum(count * sentiment)
           FROM keyword_history WHERE sentiment IS NOT NULL AND count > 0
           GROUP BY 1, 2 ORDER BY 1, 2""",
    ):
        series[keyword].append(hour)
    expected = [
        (key, *segment)
        for key in series
        for segment in brute_force_segments(series[key])
    ]
    assert collect_sorted_rows(sentiment_change_points(spark, any_dir)) == expected


def test_segmentation_breaks_ties_by_earliest_split(spark):
    scores = ["-0.3"] * 6 + ["0.4"] + ["1.1"] * 6
    history = table(
        spark, "keyword_history", [minute(60 * n, s, 7) for n, s in enumerate(scores)]
    )
    assert collect_sorted_rows(
        segment_by_change_points(history), "first_hour", "hours"
    ) == [
        ("2024010200", 6),
        ("2024010206", 7),
    ]
