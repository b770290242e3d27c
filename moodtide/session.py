"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

PARALLEL_JOBS = 8

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A micro-batch runs many small plans; keep their generated code cached across batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, `spark-submit` supplies it."""
    builder = SparkSession.builder.appName("moodtide").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="moodtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/moodtide/{label}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so Python tasks can import it without installation."""
    sc = spark.sparkContext
    if sc in _CONTEXTS_WITH_LIBRARY:
        return
    package_dir = Path(__file__).parent
    # If the package is not a directory, it was already distributed as a --py-files archive.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for file in package_dir.rglob("*.py"):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = hadoop_path(f"{scratch_folder(spark, 'library')}.zip")
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        with closing(fs.create(path, False)) as output:
            output.write(bytearray(zip_buffer.getvalue()))
        sc.addPyFile(fs.makeQualified(path).toUri().toString())
    _CONTEXTS_WITH_LIBRARY.add(sc)


def save(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared directory and read it back.

    The result survives executor loss and truncates the lineage. Unlike `checkpoint()`, it also
    gives the optimizer actual size statistics instead of an estimate that grows with every join.
    """
    return save(df, scratch_folder(df.sparkSession, label))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse within a `with` block and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def in_parallel(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run an independent Spark job for each item concurrently in a thread pool."""
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        # Each thread gets its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
