"""Inputs shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from moodtide import schemas
from moodtide.models.lexicon import Lexicon, LexiconModel
from moodtide.models.trees import TreeModel
from moodtide.session import in_parallel
from moodtide.sources.datasets import read_table
from moodtide.sources.store import Store

TEA = "tea"
COFFEE = "coffee,espresso,cold brew"


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(read_table(spark, data_dir, "lexicon"))


def read_lexicon_model(spark: SparkSession, data_dir: str) -> LexiconModel:
    probabilities = read_table(spark, data_dir, "class_probabilities")
    return LexiconModel(read_lexicon(spark, data_dir), probabilities)


def read_tree_model(spark: SparkSession, data_dir: str) -> TreeModel:
    parts = {
        part: read_table(spark, data_dir, f"model_{part}")
        for part in schemas.TREE_MODEL
    }
    return TreeModel(**parts)


def create_seeded_store(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Create a scratch store and seed `tables` from the input tables of the same names."""
    store = Store.scratch(spark)
    loaders = {
        store.history.spec.name: store.history.load,
        store.current.spec.name: store.current.replace,
        store.archive.spec.name: store.archive.load,
    }
    in_parallel(
        spark, lambda name: loaders[name](read_table(spark, data_dir, name)), tables
    )
    return store
