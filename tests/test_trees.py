"""Compare the tree model with a reference that evaluates one sentence and node merge at a time."""

from __future__ import annotations

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from moodtide.plans.posts.scores import parse_tree_sentiment, sentence_scores
from tests.builders import collect_sorted_rows


def load_reference_classifier(data_dir):
    def read_component(component):
        return pq.read_table(f"{data_dir}/model_{component}.parquet").to_pylist()

    def load_weights(component, sort_column, *columns):
        rows = sorted(read_component(component), key=lambda row: row[sort_column])
        return [np.array([row[column] for row in rows]) for column in columns]

    embeddings = {row["lemma"]: row["vector"] for row in read_component("vectors")}
    leaves = {
        row["word"]: (row["tag"], embeddings[row["lemma"]])
        for row in read_component("words")
    }
    rules = {
        (row["left_tag"], row["right_tag"]): row for row in read_component("rules")
    }
    bias, linear, tensor = load_weights("units", "unit", "bias", "linear", "tensor")
    class_bias, class_linear = load_weights("classes", "index", "bias", "linear")

    def classify(sentence):
        words = re.findall(r"\w+", sentence.lower()) or ["*"]
        nodes = [leaves.get(word, leaves["*"]) for word in words]
        while len(nodes) > 1:
            merge_candidates = [
                (rule["priority"], i, rule["parent_tag"])
                for i in range(len(nodes) - 1)
                if (rule := rules.get((nodes[i][0], nodes[i + 1][0])))
            ]
            _, i, tag = min(merge_candidates, default=(None, len(nodes) - 2, "X"))
            x = np.concatenate([nodes[i][1], nodes[i + 1][1]])
            nodes[i : i + 2] = [(tag, np.tanh(bias + linear @ x + tensor @ x @ x))]
        exp_logits = np.exp(class_bias + class_linear @ nodes[0][1])
        return exp_logits / exp_logits.sum()

    return classify


def test_tree_predictions_match_reference_classifier(spark, any_dir):
    actual = collect_sorted_rows(parse_tree_sentiment(spark, any_dir))
    classify = load_reference_classifier(any_dir)
    sentences = collect_sorted_rows(
        sentence_scores(spark, any_dir), "id", "position", "text"
    )
    assert [row[:3] for row in actual] == sentences
    for _, _, text, class_index, *probabilities in actual:
        assert probabilities == pytest.approx(classify(text), abs=1e-6)
        assert class_index == np.argmax(probabilities)
