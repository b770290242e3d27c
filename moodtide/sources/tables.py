"""Parquet tables in the Spark catalog, with upserts by key."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from moodtide import schemas
from moodtide.functions import clock
from moodtide.operators.relational import (
    collect_distinct_days,
    first_per_key,
    is_one_of,
)
from moodtide.session import in_parallel
from moodtide.sources.files import (
    Location,
    find_orphaned_backup,
    truncate_orphaned_backups,
    safety_copy,
)

KEY_PROPERTY = "moodtide.key"

_METADATA_SCHEMA = schemas.record(
    _version=schemas.LONG,
    _deleted=schemas.BOOLEAN,
    day=schemas.STRING,
    _write=schemas.LONG,
)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and primary key.

    Files are sorted by key, ascending except for the columns in `descending`. Duplicate keys
    resolve to the latest write. If `precedence` defines a hidden column, the highest value in that
    column takes priority and the latest write breaks ties.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    descending: tuple[str, ...] = ()
    precedence: StructField | None = None


def quote_sql_string(text: str) -> str:
    """Escape and quote `text` as a string literal for a DDL statement."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Table:
    """An external table located at `<root>/<name>`. Columns prefixed with `_` are hidden."""

    partitioning: ClassVar[str] = ""

    spark: SparkSession
    namespace: str
    root: str
    spec: TableSpec

    @property
    def name(self) -> str:
        return f"{self.namespace}.{self.spec.name}"

    @property
    def location(self) -> str:
        return f"{self.root}/{self.spec.name}"

    @property
    def stored_schema(self) -> StructType:
        return self.spec.schema

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Create the table if it does not exist, registering any files already at its location."""
        if self.exists():
            return
        folder = Location(self.spark, self.location)
        has_files = folder.exists()
        folder.make_folder()
        columns = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in self.stored_schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'static') {self.partitioning} "
            f"LOCATION {quote_sql_string(self.location)} "
            f"TBLPROPERTIES ('{KEY_PROPERTY}' = '{','.join(self.spec.key)}')"
        )
        if has_files and self.partitioning:
            self.spark.catalog.recoverPartitions(self.name)

    def _scan(self) -> DataFrame:
        # Streams write from separate sessions, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    @property
    def _copies(self) -> Location:
        return Location(self.spark, f"{self.root}/_rewrites/{self.spec.name}")

    def _read_copy(self, copy: Location) -> DataFrame:
        return self.spark.read.schema(self.stored_schema).parquet(copy.path)


class SnapshotTable(Table):
    """A table that is fully overwritten on every write."""

    def read(self) -> DataFrame:
        backup = find_orphaned_backup(self._copies)
        return self._read_copy(backup) if backup else self._scan()

    def replace(self, df: DataFrame) -> None:
        """Write the new rows to a backup location, then overwrite the table.

        If the backup fails, the old rows remain. If the overwrite fails, readers use the backup.
        """
        typed_columns = (
            F.col(field.name).cast(field.dataType) for field in self.spec.schema
        )
        with safety_copy(df.select(*typed_columns), self._copies) as backup_df:
            backup_df.write.insertInto(self.name, overwrite=True)
        truncate_orphaned_backups(self._copies)


@dataclass(frozen=True)
class KeyedTable(Table):
    """A single-writer, merge-on-read table partitioned by `day`, which is part of its key.

    Parquet has no MERGE, and rewriting a day for every micro-batch would cost far more than the
    batch itself. An upsert therefore appends its rows, tagged with a `_version`, to a new `_write`
    partition, and `read` deduplicates by key. A day with a single write, such as after compaction,
    needs no deduplication and is read with a plain scan.
    """

    partitioning: ClassVar[str] = "PARTITIONED BY (day, _write)"

    # SQL predicate on stored rows, which `before` and `written_since` extend.
    visible: str = "true"
    # Partition listing cached by `listed`.
    listing: tuple[tuple[str, int], ...] | None = None

    @property
    def stored_schema(self) -> StructType:
        fields = [field for field in self.spec.schema if field.name != "day"]
        precedence = [self.spec.precedence] if self.spec.precedence else []
        return StructType([*fields, *precedence, *_METADATA_SCHEMA])

    def before(self, version: int) -> KeyedTable:
        """Return a view of the table limited to versions earlier than `version`.

        A micro-batch that reads this view sees the same rows on every retry.
        """
        return replace(self, visible=f"{self.visible} AND _version < {version}")

    def written_since(self, write_id: int) -> KeyedTable:
        """Return a view for reading only the partitions whose `_write` is at least `write_id`."""
        return replace(self, visible=f"{self.visible} AND _write >= {write_id}")

    def listed(self) -> KeyedTable:
        """Return a view that caches the current partition listing for reuse across reads."""
        self.spark.catalog.refreshTable(self.name)
        return replace(self, listing=tuple(self._partitions()))

    def days(self) -> list[str]:
        """Return the days that have data files, oldest first."""
        return sorted({day for day, _ in self._partitions()})

    def has_files(self) -> bool:
        """Return whether any data is stored, including the backup of an interrupted rewrite."""
        return bool(self.days() or find_orphaned_backup(self._copies))

    def unsettled_days(self, max_writes: int = 1) -> list[str]:
        """Return days with over `max_writes` writes, oldest first. They may hold old versions."""
        return _days_to_compact(self._partitions(), max_writes)

    def read(self, *hidden_cols: str) -> DataFrame:
        """Return one row per key, including any requested hidden columns.

        Writes made after this call are excluded. Filters on `day` prune partitions, and filters on
        the other key columns are pushed down to the file scan.
        """
        return self._winners(self.read_all_versions()).select(
            *self.spec.schema.names, *hidden_cols
        )

    def read_between(
        self, column: str, start: int, end: int | None = None
    ) -> DataFrame:
        """Read rows where `column` (the epoch seconds that determine `day`) is in [start, end]."""
        df = self.read().filter(
            (F.col("day") >= clock.day_key_from_seconds(start))
            & (F.col(column) >= start)
        )
        if end is None:
            return df
        return df.filter(
            (F.col("day") <= clock.day_key_from_seconds(end)) & (F.col(column) <= end)
        )

    def read_at(self, column: str, timestamps: Collection[int]) -> DataFrame:
        """Read rows where `column` (the epoch seconds that determine `day`) is in `timestamps`."""
        days = sorted({clock.day_key_from_seconds(seconds) for seconds in timestamps})
        return self.read().filter(
            F.col("day").isin(days) & is_one_of(column, timestamps)
        )

    def read_changes(self, start_version: int) -> DataFrame:
        """Read the table with a `change` column describing writes from `start_version` onward.

        The change type is `kept`, `inserted` or `replaced`. The last two are indistinguishable
        after compaction.
        """
        min_version = F.min("_version").over(Window.partitionBy(*self.spec.key))
        change_type = (
            F.when(F.col("_version") < start_version, "kept")
            .when(F.col("_oldest") < start_version, "replaced")
            .otherwise("inserted")
        )
        versions_df = self.read_all_versions().withColumn("_oldest", F.col("_version"))
        latest_df = self._winners(versions_df, _oldest=min_version)
        return latest_df.select(*self.spec.schema.names, change_type.alias("change"))

    def read_all_versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions."""
        stored_df = self._scan()
        if backup := find_orphaned_backup(self._copies):
            stored_df = stored_df.unionByName(self._read_copy(backup))
        return stored_df.filter(self.visible)

    def load(self, df: DataFrame) -> int:
        """Bulk upsert, rebalancing by `day` to produce well-sized files."""
        return self.upsert(df.hint("rebalance", "day"))

    def upsert(self, df: DataFrame, version: int | None = None) -> int:
        """Insert or fully replace rows, which must have unique keys, and return their version.

        The version defaults to the write time, so the last write wins and repeated writes are
        idempotent for readers. A writer that supplies its own versions must do so for every write
        to the table; delivery order then does not matter.
        """
        version = _now_micros() if version is None else version
        self._append(self._as_stored(df, _version=version, _deleted=False))
        return version

    def upsert_and_read(self, df: DataFrame, version: int) -> DataFrame:
        """Upsert the rows and read them back from storage to avoid recomputing them."""
        write_id = self._append(self._as_stored(df, _version=version, _deleted=False))
        return (
            self._scan()
            .filter(F.col("_write") == write_id)
            .select(*self.spec.schema.names)
        )

    def supersede(
        self, old_df: DataFrame, new_df: DataFrame, version: int | None = None
    ) -> None:
        """Upsert `new_df` and delete the keys found only in `old_df`, in a single write."""
        version = _now_micros() if version is None else version
        null_values = {
            name: "NULL" for name in self.spec.schema.names if name not in self.spec.key
        }
        tombstones = self._as_stored(
            old_df, _version=version, _deleted=True, **null_values
        )
        upserts = self._as_stored(new_df, _version=version, _deleted=False)
        self._append(
            first_per_key(upserts.union(tombstones), self.spec.key, ["_deleted"])
        )

    def rewrite(
        self,
        days: Collection[str],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Overwrite `days` with their deduplicated rows, filtered by `filter_fn`.

        The overwrite is not atomic, so the rows are backed up first. If the job is interrupted,
        readers fall back to the backup and the next rewrite starts by restoring it.
        """
        if backup := find_orphaned_backup(self._copies):
            backup_df = self._read_copy(backup)
            self._append(backup_df)
            days = {*days, *collect_distinct_days(backup_df)}
        truncate_orphaned_backups(self._copies)
        if days:
            self._overwrite(days, filter_fn)

    def _scan(self) -> DataFrame:
        # A refresh would also invalidate every cache built on an earlier read of this listing.
        return super()._scan() if self.listing is None else self.spark.table(self.name)

    def _overwrite(
        self, days: Collection[str], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        stored_df = (
            self._scan().filter(self.visible).filter(F.col("day").isin(list(days)))
        )
        df = self._as_stored(filter_fn(self._winners(stored_df)), _write=_now_micros())
        df = self._in_file_order(df.repartitionByRange(*self._file_order()))
        with safety_copy(df, self._copies, "day") as backup_df:
            sorted_df = self._in_file_order(backup_df)

            def overwrite_day(day: str) -> None:
                writer = sorted_df.filter(F.col("day") == day).drop("day").write
                writer = writer.partitionBy("_write").option(
                    "partitionOverwriteMode", "static"
                )
                writer.parquet(f"{self.location}/day={day}", mode="overwrite")

            try:
                in_parallel(self.spark, overwrite_day, days)
            finally:
                self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    def _append(self, df: DataFrame) -> int:
        write_id = _now_micros()
        self._in_file_order(self._as_stored(df, _write=write_id)).write.insertInto(
            self.name
        )
        return write_id

    def _as_stored(self, df: DataFrame, **literals: object) -> DataFrame:
        """Select and cast to the storage schema. `literals` maps column names to SQL literals."""
        optional_cols = [
            "_write",
            *([self.spec.precedence.name] if self.spec.precedence else []),
        ]
        defaults = {name: "NULL" for name in optional_cols if name not in df.columns}
        types = {
            field.name: field.dataType.simpleString() for field in self.stored_schema
        }
        exprs = {name: f"`{name}`" for name in types} | defaults | literals
        return df.selectExpr(
            *(f"CAST({exprs[n]} AS {types[n]}) AS `{n}`" for n in types)
        )

    def _file_order(self) -> list[Column]:
        names = ["day", "_write", *(name for name in self.spec.key if name != "day")]
        return [
            F.desc(name) if name in self.spec.descending else F.asc(name)
            for name in names
        ]

    def _in_file_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._file_order())

    def _winners(self, df: DataFrame, **window_exprs: Column) -> DataFrame:
        """Deduplicate by key and drop tombstones.

        Where a key may have multiple versions, the columns in `window_exprs` are recomputed first.
        """
        partitions = self._partitions()
        uncompacted_days = _days_to_compact(partitions)
        is_interrupted = find_orphaned_backup(self._copies) is not None
        if not is_interrupted:
            # Spark lists partitions at execution time, when newer writes may have added duplicates.
            max_write_id = max((write_id for _, write_id in partitions), default=None)
            df = df.filter(F.col("_write") <= F.lit(max_write_id))
        if uncompacted_days or is_interrupted:
            needs_dedup = F.col("day").isin(uncompacted_days) | F.lit(is_interrupted)
            order = [F.desc(self.spec.precedence.name)] if self.spec.precedence else []
            versions_df = df.filter(needs_dedup).withColumns(window_exprs)
            latest_df = first_per_key(
                versions_df, self.spec.key, [*order, F.desc("_version")]
            )
            df = df.filter(~needs_dedup).unionByName(latest_df)
        return df.filter("NOT _deleted")

    def _partitions(self) -> list[tuple[str, int]]:
        """Return the `day` and `_write` values of each partition."""
        if self.listing is not None:
            return list(self.listing)
        names = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = (name.removeprefix("day=").split("/_write=") for (name,) in names)
        return [(day, int(write_id)) for day, write_id in values]


def _days_to_compact(
    partitions: list[tuple[str, int]], max_writes: int = 1
) -> list[str]:
    write_counts = Counter(day for day, _ in partitions)
    return sorted(day for day in write_counts if write_counts[day] > max_writes)


def _now_micros() -> int:
    return time.time_ns() // 1000
