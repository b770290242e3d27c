"""Model adapter for any Python function that maps a sentence to five class probabilities."""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from moodtide.functions.scores import CLASSES, NEUTRAL
from moodtide.operators.relational import with_column_no_pushdown

Classifier = Callable[[str], Sequence[float]]

# Duplicate texts arrive in bursts, so a small cache avoids most repeated inference.
SENTENCE_CACHE_SIZE = 4096

_PREDICTION_TYPE = pa.struct(
    {"matrices": pa.list_(pa.list_(pa.float64())), "error": pa.string()}
)

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PythonModel:
    """A `SentenceModel` that calls a Python classifier on Arrow batches.

    `load` runs once per task and returns the classifier, so expensive setup such as loading a
    neural network belongs there. An error from `load` fails the job. An error from the classifier
    fails only the current post.
    """

    def __init__(self, load: Callable[[], Classifier]) -> None:
        self._load = load

    def predict(self, df: DataFrame) -> DataFrame:
        load = self._load

        @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            classify = load()
            cached = lru_cache(SENTENCE_CACHE_SIZE)(
                lambda text: [float(p) for p in classify(text)]
            )
            for batch in batches:
                yield pa.array(
                    [_answer(cached, texts) for texts in batch.to_pylist()],
                    _PREDICTION_TYPE,
                )

        predictions = with_column_no_pushdown(
            df, "_answer", predict_batches("sentence_texts")
        )
        return predictions.select(*df.columns, "_answer.*")


def _answer(
    classify: Classifier, sentences: Sequence[str] | None
) -> tuple[list[Sequence[float]] | None, str | None]:
    if sentences is None:
        return None, None
    try:
        return [classify(sentence) for sentence in sentences], None
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"


def load_word_votes(lexicon: str) -> Classifier:
    """Build a `word_vote_classifier` from the Parquet table (`word`, `weight`) at URI `lexicon`."""
    weights = pq.read_table(lexicon, columns=["word", "weight"]).to_pydict()
    return word_vote_classifier(dict(zip(weights["word"], weights["weight"])))


def word_vote_classifier(
    weights: Mapping[str, int], max_tokens: int = 60
) -> Classifier:
    """Build an example classifier that counts lexicon words per class, with add-one smoothing.

    Like a network with a fixed input length, it rejects sentences longer than `max_tokens`.
    """
    token_pattern = re.compile(r"\w+")

    def classify(sentence: str) -> list[float]:
        words = token_pattern.findall(sentence.lower())
        if len(words) > max_tokens:
            raise ValueError(
                f"a sentence has {len(words)} tokens; the limit is {max_tokens}"
            )
        votes = Counter(weights.get(word) for word in words)
        counts = [1 + votes[index - NEUTRAL] for index in CLASSES]
        total = sum(counts)
        return [count / total for count in counts]

    return classify
