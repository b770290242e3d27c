from __future__ import annotations

from types import SimpleNamespace

import pytest

from moodtide.session import materialize, shared_folder
from tests.builders import local_path, collect_sorted_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    checkpoint_dir = local_path(spark.conf.get("spark.checkpoint.dir"))
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]
    assert {
        local_path(file).is_relative_to(checkpoint_dir) for file in df.inputFiles()
    } == {True}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
