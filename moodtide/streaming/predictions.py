"""Score the live feed by joining it with a stream of predictions from an external model.

Either stream may lag by any amount, so both are buffered in tables partitioned by day. Each
micro-batch joins its posts with all predictions and its predictions with earlier posts, reading
only the time buckets (`slot`) that can contain matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodtide import schemas
from moodtide.functions import clock
from moodtide.functions.scores import SCORES
from moodtide.operators.posts import filter_eligible_posts
from moodtide.operators.relational import collect_distinct_times, skew_join
from moodtide.operators.scoring import score_matrices, filter_succeeded
from moodtide.session import cached
from moodtide.sources.files import Location, write_once
from moodtide.sources.store import STATE_PREFIX, Store
from moodtide.sources.tables import TableSpec
from moodtide.streaming import runner
from moodtide.streaming.runner import AVAILABLE_NOW, Schedule

POST_WITH_PREDICTION = schemas.record(
    id=schemas.LONG,
    ts=schemas.TIMESTAMP,
    scored_at=schemas.TIMESTAMP,
    text=schemas.STRING,
    sentiment=schemas.DOUBLE,
    weighted=schemas.DOUBLE,
)
JOINED_POSTS_NAME = "answered_posts"


def _buffer_table_spec(name: str, *columns: str) -> TableSpec:
    """Define a state table of distinct rows per `batch`, with occurrence counts in `copies`."""
    metadata_schema = schemas.record(
        slot=schemas.LONG, batch=schemas.LONG, day=schemas.STRING
    )
    fields = [*metadata_schema, *(POST_WITH_PREDICTION[column] for column in columns)]
    schema = StructType([*fields, *schemas.record(copies=schemas.LONG)])
    return TableSpec(STATE_PREFIX + name, schema, (*metadata_schema.names, *columns))


BUFFERED_POSTS = _buffer_table_spec("waiting_posts", "id", "ts", "text")
BUFFERED_PREDICTIONS = _buffer_table_spec("waiting_answers", "id", "scored_at", *SCORES)


def start_prediction_join(
    feed: DataFrame,
    predictions: DataFrame,
    store: Store,
    max_delay: int = 10 * clock.MINUTE,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write each eligible post once per valid prediction made in the next `max_delay` seconds."""
    tables = [store.table(spec) for spec in (BUFFERED_POSTS, BUFFERED_PREDICTIONS)]

    def to_buffer_rows(df: DataFrame, time_col: str, batch_id: int) -> DataFrame:
        slot = clock.bucket_end(time_col, max_delay)
        metadata_cols = {
            "slot": slot,
            "batch": F.lit(batch_id),
            "day": clock.day_key(slot),
        }
        return (
            df.groupBy(*df.columns)
            .agg(F.count("*").alias("copies"))
            .withColumns(metadata_cols)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        post_buffer, prediction_buffer = (table.before(batch_id) for table in tables)
        runner.compact_when_due(schedule, batch_id, post_buffer, prediction_buffer)
        with cached(batch_df):
            new_posts = to_buffer_rows(runner.side(batch_df, "post"), "ts", batch_id)
            new_predictions = to_buffer_rows(
                runner.side(batch_df, "answer"), "scored_at", batch_id
            )
            old_posts = post_buffer.read_at(
                "slot", _collect_slots(new_predictions, -max_delay)
            )
            old_predictions = prediction_buffer.read_at(
                "slot", _collect_slots(new_posts, max_delay)
            )
            joined = _interval_join(
                new_posts, new_predictions.unionByName(old_predictions), max_delay
            )
            joined = joined.union(_interval_join(old_posts, new_predictions, max_delay))
            write_once(joined, _joined_posts_folder(store), f"batch-{batch_id}")
            for table, df in zip(tables, (new_posts, new_predictions)):
                table.upsert(df, batch_id)

    scored = filter_succeeded(score_matrices(predictions)).withColumnRenamed(
        "post_id", "id"
    )
    combined = runner.union_streams(
        post=filter_eligible_posts(feed).select("id", "ts", "text"),
        answer=scored.select("id", "scored_at", *SCORES),
    )
    return runner.start_foreach_batch(
        combined, process_batch, store.checkpoint(JOINED_POSTS_NAME), schedule
    )


def read_joined_posts(store: Store) -> DataFrame:
    reader = store.spark.read.schema(POST_WITH_PREDICTION)
    return reader.parquet(_joined_posts_folder(store).path, recursiveFileLookup=True)


def _interval_join(
    posts: DataFrame, predictions: DataFrame, max_delay: int
) -> DataFrame:
    """Join each post with its predictions from the next `max_delay` seconds.

    A matching prediction falls in the post's slot or the next, so adding `slot` to the join key
    avoids comparing deliveries that are hours apart.
    """
    candidates = predictions.select(
        "id",
        "scored_at",
        *SCORES,
        F.col("copies").alias("answer_copies"),
        F.explode(F.array("slot", F.col("slot") - max_delay)).alias("slot"),
    )
    deadline = F.col("ts") + F.make_dt_interval(secs=F.lit(max_delay))
    return (
        skew_join(posts, candidates, ["id", "slot"])
        .filter(F.col("scored_at").between(F.col("ts"), deadline))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .withColumn("answer_copy", F.explode(F.sequence(F.lit(1), "answer_copies")))
        .select(*POST_WITH_PREDICTION.names)
    )


def _collect_slots(df: DataFrame, step: int) -> set[int]:
    return {
        slot + offset
        for slot in collect_distinct_times(df, "slot")
        for offset in (0, step)
    }


def _joined_posts_folder(store: Store) -> Location:
    folder = Location(store.spark, store.root) / JOINED_POSTS_NAME
    folder.make_folder()
    return folder
