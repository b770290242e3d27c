"""Command-line interface to run the services and to maintain and query a store."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from moodtide import schemas
from moodtide.functions import clock
from moodtide.models.base import SentenceModel
from moodtide.models.trained import TrainedModel
from moodtide.operators import reports
from moodtide.operators.tracks import track_table
from moodtide.plans.inputs import read_lexicon_model, read_tree_model
from moodtide.plans.registry import discover_jobs
from moodtide.session import build_session
from moodtide.sources import export, feed, maintenance
from moodtide.sources.files import BATCH_BYTES
from moodtide.sources.store import NAMESPACE, Store
from moodtide.sources.topics import TOPIC, Topic, open_topic
from moodtide.streaming import (
    alerts,
    bursts,
    closing,
    ingest,
    resends,
    services,
    sliding,
)
from moodtide.streaming.runner import Schedule, wait_for

Command = Callable[[SparkSession, Namespace], None]
OptionGroup = Callable[[ArgumentParser], None]

MONITORS = {
    "alerts": alerts.start_alerts,
    "bursts": bursts.start_bursts,
    "closing-history": closing.start_closing_history,
    "sliding-windows": sliding.start_sliding_windows,
    "without-resends": resends.start_history_without_resends,
}
REPORTS = {
    "minutes": lambda data_store: reports.minute_series(data_store.history.read()),
    "hours": lambda data_store: data_store.hourly_report().drop("grain"),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moodtide").setLevel(logging.INFO)
    args.command(build_session(args.master), args)


def ingest_feed(spark: SparkSession, args: Namespace) -> None:
    """Ingest JSON Lines feed files into a post table, quarantining malformed records."""
    wait_for(
        *ingest.start_ingest(
            spark, args.feed, args.target, _schedule(args), args.batch_bytes
        )
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score the feed and publish a message per post and track."""
    query = services.start_scoring(
        *_scoring_inputs(spark, args),
        _topic(args),
        args.checkpoint,
        _schedule(args),
        args.strip_mentions,
        args.failures,
    )
    wait_for(query)


def store(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into the history, snapshot and archive tables."""
    source = _topic(args).stream(spark)
    target = _open_store(spark, args)
    notices = _stream_deletion_notices(spark, args)
    schedule = _schedule(args)
    wait_for(
        services.start_storing(
            source, target, args.interval, schedule, args.time, notices
        )
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the scoring and storage services in one process."""
    services.run_both_services(
        *_scoring_inputs(spark, args),
        _topic(args),
        _open_store(spark, args),
        args.interval,
        _schedule(args),
        strip_mentions=args.strip_mentions,
        failures=args.failures,
        time_mode=args.time,
        notices=_stream_deletion_notices(spark, args),
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run a monitor that streams a topic into an additional store table."""
    source = _topic(args).stream(spark)
    wait_for(
        MONITORS[args.monitor](
            source, _open_store(spark, args), schedule=_schedule(args)
        )
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Upsert a Parquet table of messages into the store, and rebuild the snapshot."""
    target = _open_store(spark, args)
    messages = spark.read.schema(schemas.MESSAGE).parquet(args.messages)
    maintenance.backfill_history(target, messages, args.interval)
    maintenance.backfill_archive(target, messages, args.interval)
    maintenance.quarantine(target, messages)
    maintenance.rebuild_snapshot(target)


def maintain(spark: SparkSession, args: Namespace) -> None:
    """Apply any requested deletions and downsampling, then compact closed daily partitions."""
    target = _open_store(spark, args)
    if args.deletion_notices:
        notices = spark.read.schema(schemas.DELETION_NOTICE).parquet(
            args.deletion_notices
        )
        maintenance.erase_posts(target, notices)
    if args.minute_days:
        maintenance.downsample(target, args.minute_days)
    for table in (target.history, target.archive):
        maintenance.compact_closed_days(table)


def export_current(spark: SparkSession, args: Namespace) -> None:
    """Write the current snapshot as one JSON array."""
    export.export_snapshot(_open_store(spark, args).current.read(), args.file)


def report(spark: SparkSession, args: Namespace) -> None:
    """Show the stored history by minute or by hour, newest first."""
    _write_or_show(REPORTS[args.report](_open_store(spark, args)), args)


def chart(spark: SparkSession, args: Namespace) -> None:
    """Show scores pivoted by the selected keywords, by minute or by hour, newest first."""
    data_store = _open_store(spark, args)
    keywords = {keyword: keyword for keyword in args.keyword}
    if args.chart == "minutes":
        chart_df = reports.minute_chart(data_store.history.read(), keywords)
    else:
        chart_df = reports.pivot(data_store.hourly_report(), "datetime", keywords)
    _write_or_show(chart_df.orderBy("datetime", ascending=False), args)


def lookup(spark: SparkSession, args: Namespace) -> None:
    """Show one keyword's per-minute history over a time range, newest first."""
    history = _open_store(spark, args).history
    _write_or_show(
        maintenance.scan_keyword_range(history, args.keyword, args.start, args.end),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the views keywords, keyword_hours, current_keywords and archived_posts."""
    _write_or_show(_open_store(spark, args).sql(args.statement), args)


def tables(spark: SparkSession, args: Namespace) -> None:
    """List the store's tables with their columns, keys and sizes."""
    _write_or_show(_open_store(spark, args).describe(), args)


def job(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a directory of input tables."""
    _write_or_show(discover_jobs()[args.name](spark, args.data), args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="moodtide", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *groups: OptionGroup
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in groups:
            add_options(subparser)
        return subparser.add_argument

    add_arg = add_command("ingest", ingest_feed, _schedule_options)
    add_arg("feed", help="the folder that receives feed files")
    add_arg("target", help="the folder for the post table and the broken lines")

    add_arg = add_command(
        "score", score, _scoring_options, _topic_options, _schedule_options
    )
    add_arg("--checkpoint", required=True, help="the folder in which progress is saved")

    storage_groups = (
        _topic_options,
        _store_options,
        _storage_write_options,
        _schedule_options,
    )
    add_command("store", store, *storage_groups)
    add_command("run", run, _scoring_options, *storage_groups)

    add_arg = add_command(
        "watch", watch, _topic_options, _store_options, _schedule_options
    )
    add_arg(
        "monitor", choices=MONITORS, help="without-resends needs a store of its own"
    )

    add_arg = add_command("backfill", backfill, _store_options, _interval_option)
    add_arg(
        "messages",
        help="a Parquet table that holds all messages of the minutes it covers",
    )

    add_arg = add_command("maintain", maintain, _store_options)
    add_arg(
        "--deletion-notices", help="a Parquet table of posts to erase from the store"
    )
    add_arg(
        "--minute-days",
        type=int,
        help="replace minutes before the newest N days by hours",
    )

    add_command("export", export_current, _store_options)("file")
    add_command("report", report, _store_options, _output_options)(
        "report", choices=REPORTS
    )
    add_command("sql", sql, _store_options, _output_options)("statement")
    add_command("tables", tables, _store_options, _output_options)

    add_arg = add_command("chart", chart, _store_options, _output_options)
    add_arg("chart", choices=REPORTS)
    add_arg(
        "--keyword",
        action="append",
        required=True,
        help="a whole track; may be repeated",
    )

    add_arg = add_command("lookup", lookup, _store_options, _output_options)
    add_arg("keyword")
    add_arg(
        "start",
        type=clock.epoch_seconds,
        help="the first minute, as ISO 8601; UTC by default",
    )
    add_arg("end", type=clock.epoch_seconds, help="the first minute that is left out")

    add_arg = add_command("job", job, _output_options)
    add_arg(
        "name",
        choices=sorted(discover_jobs()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_arg("data", help="the folder of input tables")
    return parser


def _scoring_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed", required=True, help="the folder that receives feed files"
    )
    parser.add_argument("--format", choices=feed.FORMATS, default="json")
    tracks = parser.add_mutually_exclusive_group(required=True)
    tracks.add_argument(
        "--track", action="append", help="comma-separated phrases; may be repeated"
    )
    tracks.add_argument("--track-table", help="a Parquet table of tracks")
    model = parser.add_mutually_exclusive_group(required=True)
    model.add_argument(
        "--lexicon", help="a folder with the tables lexicon and class_probabilities"
    )
    model.add_argument("--model", help="the folder of a trained model")
    model.add_argument(
        "--tree-model", help="a folder with the five model_ tables of a tree model"
    )
    parser.add_argument(
        "--strip-mentions", action="store_true", help="hide @names from the model"
    )
    parser.add_argument(
        "--failures", help="a folder for the posts on which the model fails"
    )


def _storage_write_options(parser: ArgumentParser) -> None:
    _interval_option(parser)
    modes = services.TIME_MODES
    parser.add_argument(
        "--time", choices=modes, default=modes[0], help="which time counts"
    )
    parser.add_argument(
        "--deletion-notices", help="a folder that receives them as Parquet files"
    )


def _topic_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topics", required=True, help="a folder of topics, or kafka://<servers>"
    )
    parser.add_argument("--topic", default=TOPIC, help="default: %(default)s")


def _store_options(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="the folder of the store")
    parser.add_argument("--namespace", default=NAMESPACE, help="default: %(default)s")


def _interval_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval", type=int, default=clock.MINUTE, help="seconds per bucket"
    )


def _schedule_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", type=int, help="keep running, with a batch every N seconds"
    )
    parser.add_argument(
        "--lateness", type=int, help="skip messages more than N seconds late"
    )
    parser.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="input per batch"
    )
    parser.add_argument(
        "--tasks", type=int, help="deal each batch out evenly to N tasks"
    )


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="otherwise, print this many rows"
    )


def _scoring_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, SentenceModel]:
    if args.track:
        tracks = track_table(spark, args.track)
    else:
        tracks = spark.read.schema(schemas.TRACK).parquet(args.track_table)
    if args.model:
        model = TrainedModel.load(spark, args.model)
    elif args.tree_model:
        model = read_tree_model(spark, args.tree_model)
    else:
        model = read_lexicon_model(spark, args.lexicon)
    return (
        feed.stream_posts(spark, args.feed, args.format, args.batch_bytes),
        tracks,
        model,
    )


def _topic(args: Namespace) -> Topic:
    return open_topic(args.topics, args.topic, args.batch_bytes)


def _stream_deletion_notices(spark: SparkSession, args: Namespace) -> DataFrame | None:
    notices_dir = args.deletion_notices
    return (
        feed.stream_notices(spark, notices_dir, args.batch_bytes)
        if notices_dir
        else None
    )


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store, args.namespace).create()


def _schedule(args: Namespace) -> Schedule:
    return Schedule(args.every, args.lateness, tasks=args.tasks)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
