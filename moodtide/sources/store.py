"""The store: a catalog namespace with the per-minute history, current snapshot and post archive."""

from __future__ import annotations

import re
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from moodtide import schemas
from moodtide.operators.reports import hourly_series
from moodtide.session import scratch_folder
from moodtide.sources import retention
from moodtide.sources.files import Location
from moodtide.sources.tables import (
    KEY_PROPERTY,
    KeyedTable,
    SnapshotTable,
    TableSpec,
    quote_sql_string,
)

NAMESPACE = "sentiment"

HISTORY = TableSpec(
    "keyword_history",
    schemas.HISTORY,
    ("keyword", "day", "timestamp"),
    descending=("timestamp",),
)
CURRENT = TableSpec("keyword_current", schemas.CURRENT, ("keyword",))
ARCHIVE = TableSpec(
    "post_archive",
    schemas.ARCHIVE,
    ("id", "day"),
    precedence=StructField("_arrival", schemas.ARRIVAL),
)
# Dead-letter table for messages rejected by a target table, partitioned by arrival day.
REJECTED = TableSpec(
    "rejected_messages",
    StructType(
        [
            *schemas.MESSAGE,
            *schemas.record(
                target=schemas.STRING, reason=schemas.STRING, day=schemas.STRING
            ),
        ]
    ),
    ("shard", "shard_offset", "target", "day"),
)

# Posts whose text must never be stored again, partitioned by the day of the deletion notice.
WITHDRAWN = TableSpec(
    "withdrawn_posts",
    schemas.record(id=schemas.LONG, day=schemas.STRING),
    ("id", "day"),
)

# Name prefix for streaming state tables, which `Store.describe` excludes.
STATE_PREFIX = "state_"
HISTORY_VIEW = "keywords"
HOURS_VIEW = "keyword_hours"


class Store:
    """The tables and streaming checkpoints of one deployment.

    All data is stored under `root`, so a session with an empty catalog can reopen the store.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace: str = NAMESPACE
    ) -> None:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", namespace):
            raise ValueError(f"not a valid namespace: {namespace!r}")
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.namespace = namespace
        self.history = KeyedTable(spark, namespace, self.root, HISTORY)
        self.current = SnapshotTable(spark, namespace, self.root, CURRENT)
        self.archive = KeyedTable(spark, namespace, self.root, ARCHIVE)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store with a unique namespace in the shared scratch directory."""
        namespace = f"{NAMESPACE}_{uuid.uuid4().hex}"
        return cls(spark, scratch_folder(spark, "store"), namespace).create()

    def create(self) -> Store:
        """Create the namespace and its three core tables if they do not exist."""
        catalog = self.spark.catalog
        # Dropping a namespace deletes its directory, so the tables are stored outside it.
        db_location = f"{self.root}/_namespace"
        if not catalog.databaseExists(self.namespace):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {quote_sql_string(db_location)}"
            )
        elif (
            actual := unquote(catalog.getDatabase(self.namespace).locationUri)
        ) != db_location:
            raise ValueError(
                f"namespace {self.namespace} belongs to {actual}, not to {db_location}"
            )
        for table in (self.history, self.current, self.archive):
            table.create()
        return self

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return an additional table in this store, creating it if it does not exist."""
        table = KeyedTable(self.spark, self.namespace, self.root, spec)
        table.create()
        return table

    def has_table(self, spec: TableSpec) -> bool:
        """Return whether the table exists in storage, regardless of which session created it."""
        return Location(self.spark, f"{self.root}/{spec.name}").exists()

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/_checkpoints/{stream_name}"

    @property
    def hours(self) -> KeyedTable:
        """The hourly table into which retention downsamples old per-minute rows."""
        return self.table(retention.DOWNSAMPLED)

    def hourly_report(self) -> DataFrame:
        """Return the report by keyword and hour, newest first, including downsampled days."""
        if self.has_table(retention.DOWNSAMPLED):
            return retention.hourly_report(self.history, self.hours)
        return hourly_series(self.history.read()).withColumn("grain", F.lit("minute"))

    def sql(self, statement: str) -> DataFrame:
        """Run SQL against the three core table views and the `keyword_hours` report view."""
        register_views(self.history.read(), self.current.read(), self.archive.read())
        self.hourly_report().createOrReplaceTempView(HOURS_VIEW)
        return self.spark.sql(statement)

    def describe(self) -> DataFrame:
        """Return catalog metadata: one row per table and column, with the table's row count."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.namespace}").collect()
        names = sorted(row["tableName"] for row in tables if not row["isTemporary"])
        public_names = (name for name in names if not name.startswith(STATE_PREFIX))
        return reduce(DataFrame.unionByName, map(self._describe_table, public_names))

    def _describe_table(self, name: str) -> DataFrame:
        full_name = f"{self.namespace}.{name}"
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect())
        key = tuple(properties.get(KEY_PROPERTY, "").split(","))
        stored_schema = self.spark.table(full_name).schema
        schema = StructType(
            [field for field in stored_schema if not field.name.startswith("_")]
        )
        table_cls = KeyedTable if "_version" in stored_schema.names else SnapshotTable
        df = table_cls(
            self.spark, self.namespace, self.root, TableSpec(name, schema, key)
        ).read()
        columns = (
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(field.name in key).alias("is_key"),
            )
            for field in schema
        )
        return df.agg(F.count("*").alias("table_rows")).select(
            F.inline(F.array(*columns)), "*"
        )


def register_history_view(history: DataFrame) -> DataFrame:
    """Register the history as the `keywords` temp view and return the view."""
    history.createOrReplaceTempView(HISTORY_VIEW)
    return history.sparkSession.table(HISTORY_VIEW)


def register_views(history: DataFrame, current: DataFrame, archive: DataFrame) -> None:
    """Register the `keywords`, `current_keywords` and `archived_posts` temp views."""
    register_history_view(history)
    current.createOrReplaceTempView("current_keywords")
    archive.createOrReplaceTempView("archived_posts")
