"""Jobs that run the scoring and storage services, individually or end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions import clock
from moodtide.functions.scores import SCORES
from moodtide.operators.messages import decode
from moodtide.plans.inputs import create_seeded_store, read_lexicon_model
from moodtide.session import materialize, scratch_folder
from moodtide.sources.datasets import read_table, stream_table
from moodtide.sources.store import HISTORY, Store
from moodtide.sources.topics import TOPIC, FolderTopic
from moodtide.streaming import services
from moodtide.streaming.runner import available_now_on_all_cores, wait_for


def score_posts_to_messages(
    spark: SparkSession, data_dir: str, topic: str = TOPIC
) -> DataFrame:
    """Run the scoring service over the feed and return the published messages."""
    scratch_dir = scratch_folder(spark, "scoring")
    output_topic = FolderTopic(scratch_dir, topic)
    feed = stream_table(spark, data_dir, "posts")
    tracks = read_table(spark, data_dir, "tracks")
    model = read_lexicon_model(spark, data_dir)
    checkpoint = f"{scratch_dir}/_checkpoint"
    wait_for(
        services.start_scoring(
            feed,
            tracks,
            model,
            output_topic,
            checkpoint,
            available_now_on_all_cores(spark),
        )
    )
    fields = ("keyword", "text", "tags", *SCORES, "sentence_count")
    published = decode(output_topic.read(spark), *fields).select("key", *fields)
    return published.withColumn("tags", F.array_join("tags", ","))


def stream_sentiment_store(
    spark: SparkSession, data_dir: str, interval: int = clock.MINUTE
) -> DataFrame:
    """Run the storage service over the message log and return the resulting history."""
    store = Store.scratch(spark)
    wait_for(
        services.start_storing(
            stream_table(spark, data_dir, "messages"), store, interval
        )
    )
    return store.history.read()


def stream_posts_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both services, from the raw feed to the three tables, and return the history."""
    store = Store.scratch(spark)
    feed = stream_table(spark, data_dir, "posts")
    tracks = read_table(spark, data_dir, "tracks")
    model = read_lexicon_model(spark, data_dir)
    topic = FolderTopic(scratch_folder(spark, "topics"))
    services.run_both_services(
        feed, tracks, model, topic, store, schedule=available_now_on_all_cores(spark)
    )
    return store.history.read()


def stream_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an existing snapshot with the latest minute of the message stream."""
    store = create_seeded_store(spark, data_dir, "keyword_current")
    wait_for(services.start_history(stream_table(spark, data_dir, "messages"), store))
    return store.current.read()


def stream_text_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream message texts into an archive and return its contents."""
    store = Store.scratch(spark)
    wait_for(services.start_archive(stream_table(spark, data_dir, "messages"), store))
    return store.archive.read()


def stream_arrival_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history that buckets messages by arrival time instead of event time."""
    store = Store.scratch(spark)
    messages = services.with_bucket_time(
        stream_table(spark, data_dir, "messages"), "arrival"
    )
    wait_for(services.start_history(messages, store))
    return store.history.read()


def stream_erase_withdrawn_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages and deletion notices into a seeded archive and return the remaining rows."""
    store = create_seeded_store(spark, data_dir, "post_archive")
    messages = stream_table(spark, data_dir, "messages")
    notices = stream_table(spark, data_dir, "deletion_notices")
    wait_for(services.start_archive(messages, store, notices=notices))
    return store.archive.read()


def stream_restart_resume(
    spark: SparkSession, data_dir: str, stop_at: str = "2024-02-29 00:00:30"
) -> DataFrame:
    """Replay the message log through the storage service, simulating a restart at `stop_at`.

    Returns the final history, with each row's count before the restart.
    """
    messages = read_table(spark, data_dir, "messages")
    is_before_stop = F.unix_seconds("arrived_at") < clock.epoch_seconds(stop_at)
    store = Store.scratch(spark)
    topic = FolderTopic(scratch_folder(spark, "topics"))

    topic.publish(messages.filter(is_before_stop), "before-stop")
    wait_for(services.start_storing(topic.stream(spark), store))
    counts = store.history.read().select(
        *HISTORY.key, F.col("count").alias("count_at_stop")
    )
    counts_at_stop = materialize(counts, "counts-at-stop")

    topic.publish(messages.filter(~is_before_stop), "after-stop")
    wait_for(services.start_storing(topic.stream(spark), store))
    return store.history.read().join(counts_at_stop, list(HISTORY.key), "left")
