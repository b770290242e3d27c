"""File operations that DataFrame writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import logging
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from moodtide.session import save

logger = logging.getLogger(__name__)

BATCH_BYTES = 16 * 2**30

_COPY_BUFFER_BYTES = 2**20
_SAVED = "_SAVED"
_RESTORED = "_RESTORED"


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return an Arrow-compatible URI for accessing this location from a task."""
        qualified_uri = self._system.makeQualified(self._path).toUri().toASCIIString()
        return re.sub("^s3a:", "s3:", qualified_uri)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def children(self) -> list[Location]:
        entries = self._system.listStatus(self._path) if self.exists() else []
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def move_to(self, target: Location) -> None:
        """Publish a fully written directory by renaming it to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        with closing(self._system.create(self._path, True)) as output:
            output.write(bytearray(text.encode()))

    def concatenate(
        self, prefix: str, parts_dir: Location, suffix: str, skip: int = 0
    ) -> None:
        """Concatenate the part files in `parts_dir` into this file, between `prefix` and `suffix`.

        The first `skip` bytes of the first non-empty part are dropped. A fixed-size copy buffer
        allows parts of any size. Readers see the old content until the new file is complete.
        """
        staging_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        try:
            staging_file._join(prefix, parts_dir, suffix, skip)
            staging_file._take_place_of(self)
        finally:
            staging_file._system.delete(staging_file._path, False)

    def _take_place_of(self, target: Location) -> None:
        jvm = self.spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = getattr(jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(self._path, target._path, options)

    def _join(self, prefix: str, parts_dir: Location, suffix: str, skip: int) -> None:
        copy_bytes = getattr(self.spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        part_files = parts_dir._system.globStatus((parts_dir / "part-*")._path)
        with closing(self._system.create(self._path, True)) as output:
            output.write(bytearray(prefix.encode()))
            for part_file in filter(lambda status: status.getLen() > 0, part_files):
                with closing(
                    parts_dir._system.open(part_file.getPath())
                ) as input_stream:
                    input_stream.seek(skip)
                    copy_bytes(input_stream, output, _COPY_BUFFER_BYTES, False)
                skip = 0
            output.write(bytearray(suffix.encode()))


def file_stream(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader that splits any backlog into micro-batches of about `batch_bytes`."""
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def write_once(df: DataFrame, parent_dir: Location, name: str) -> None:
    """Atomically publish `df` as the Parquet subdirectory `name`, unless it already exists."""
    if not (parent_dir / name).exists():
        # Readers skip names that start with an underscore.
        staging_dir = parent_dir / f"_draft-{uuid.uuid4().hex}"
        df.write.parquet(staging_dir.path)
        staging_dir.move_to(parent_dir / name)


@contextmanager
def safety_copy(
    df: DataFrame, parent_dir: Location, *partition_by: str
) -> Iterator[DataFrame]:
    """Back up `df` to a new directory under `parent_dir` and yield the backup as a DataFrame.

    The backup is deleted if the `with` block succeeds and retained if it fails.
    """
    backup = parent_dir / f"{time.time_ns()}-{uuid.uuid4().hex}"
    backup_df = save(df, backup.path, *partition_by)
    (backup / _SAVED).write_text("")
    yield backup_df
    backup._system.delete(backup._path, True)


def find_orphaned_backup(parent_dir: Location) -> Location | None:
    """Return the latest complete, untruncated backup left by an unfinished `safety_copy` block."""
    return next(
        (
            backup
            for backup in reversed(parent_dir.children())
            if (backup / _SAVED).exists()
        ),
        None,
    )


def truncate_orphaned_backups(parent_dir: Location) -> None:
    """Truncate the complete and partial backups left by failed `safety_copy` blocks.

    Call this once their table no longer needs them. Otherwise, rows later deleted from the
    table would remain in the backups.
    """
    for backup in parent_dir.children():
        if not (backup / _RESTORED).exists():
            parent_dir.spark.range(0).selectExpr("'' AS line").write.mode(
                "overwrite"
            ).text(backup.path)
            (backup / _RESTORED).write_text("")
            logger.warning(
                "the copy in %s is no longer needed; it can be removed", backup.path
            )
