"""Commands for publishing to the topic and running streaming jobs."""

import threading
from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from moodwire import schemas
from moodwire.cli import options
from moodwire.cli.options import (
    register_command,
    output_option,
    rules_option,
    scorer_option,
    stop_on_signal,
    stream_option,
    topic_option,
    warehouse_option,
)
from moodwire.jobs import publishing
from moodwire.operators.generators import generate_load_test_posts
from moodwire.operators.sql_surface import SAMPLE_CHECKS, register_views
from moodwire.operators.tracking import DEFAULT_KEYWORDS
from moodwire.sources.starter import STARTER_POOLS
from moodwire.streaming import rehearsal
from moodwire.streaming.alerts import NegativeAlerts
from moodwire.streaming.capture import DEFAULT_CAP, run_live, start_capture, tweet_feed
from moodwire.streaming.closed_windows import ClosedWindows
from moodwire.streaming.hashtags import FrequentHashtags
from moodwire.streaming.ingest import start_ingest
from moodwire.streaming.runner import StreamJob
from moodwire.streaming.summaries import (
    ArrivalSummary,
    RunningSummary,
    SlidingRuleSummary,
    WindowSummary,
)
from moodwire.streaming.throughput import throughput_report

BATCH_HANDLERS = {
    "summary": RunningSummary,
    "hourly": WindowSummary,
    "alerts": NegativeAlerts,
}
MONITORS = {
    "arrivals": ArrivalSummary,
    "closed-hours": ClosedWindows,
    "hashtags": FrequentHashtags,
    "sliding-rules": SlidingRuleSummary,
}
_REQUIRES_RULES = (NegativeAlerts, SlidingRuleSummary)


def add_commands(subparsers) -> None:
    sink_options = (warehouse_option, stream_option, scorer_option)
    parser = register_command(
        subparsers, ingest, topic_option, *sink_options, rules_option
    )
    parser.add_argument(
        "--keep",
        nargs="*",
        default=[],
        choices=BATCH_HANDLERS,
        help="tables to update with each batch",
    )
    parser.add_argument(
        "--throughput", action="store_true", help="print batch timings at the end"
    )

    register_command(
        subparsers, capture, _feed_option, _capture_option, topic_option, stream_option
    )
    register_command(
        subparsers, live, _feed_option, _capture_option, topic_option, *sink_options
    )

    parser = register_command(
        subparsers, monitor, _feed_option, *sink_options, rules_option
    )
    parser.add_argument("table", choices=MONITORS)

    parser = register_command(subparsers, show, warehouse_option, output_option)
    parser.add_argument("table", choices=BATCH_HANDLERS | MONITORS)

    parser = register_command(subparsers, publish, topic_option, _unsent_option)
    parser.add_argument("--source", required=True, help="Parquet table of posts")

    register_command(subparsers, load_test, topic_option, _unsent_option, _load_option)

    parser = register_command(
        subparsers,
        rehearse,
        topic_option,
        warehouse_option,
        scorer_option,
        _load_option,
    )
    parser.add_argument(
        "--checkpoint", required=True, help="folder from which a restart resumes"
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream from the topic, enrich valid posts and append them to the posts table."""
    topic = options.topic(spark, args)
    warehouse = options.warehouse(spark, args)
    batch_handlers = [_open_output_table(spark, args, name) for name in args.keep]
    scorer = options.load_scorer(spark, args)
    trigger = options.trigger(args)
    job = start_ingest(
        topic.stream(), warehouse, args.checkpoint, scorer, trigger, batch_handlers
    )
    _await_termination(job)
    if args.throughput:
        report = throughput_report(job, warehouse, topic.read()).orderBy("batch_id")
        report.show(report.count())


def capture(spark: SparkSession, args: Namespace) -> None:
    """Publish tweets from the live feed that contain a tracked keyword."""
    tweets = tweet_feed(spark, args.feed, args.format)
    topic = options.topic(spark, args)
    trigger = options.trigger(args)
    _await_termination(
        start_capture(tweets, topic, args.checkpoint, args.keywords, args.cap, trigger)
    )


def live(spark: SparkSession, args: Namespace) -> None:
    """Run capture and ingest together."""
    with stop_on_signal(threading.Event()) as stop_event:
        run_live(
            tweet_feed(spark, args.feed, args.format),
            options.topic(spark, args),
            options.warehouse(spark, args),
            args.checkpoint,
            options.load_scorer(spark, args),
            args.keywords,
            args.cap,
            options.trigger(args),
            stop_event,
        )


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep a summary of the live feed up to date."""
    tweets = tweet_feed(spark, args.feed, args.format)
    table = _open_output_table(spark, args, args.table)
    _await_termination(
        table.start(
            tweets,
            args.checkpoint,
            options.load_scorer(spark, args),
            options.trigger(args),
        )
    )


def show(spark: SparkSession, args: Namespace) -> None:
    """Read a table maintained by ingest or monitor."""
    table = (BATCH_HANDLERS | MONITORS)[args.table](
        spark, f"{args.warehouse}/{args.table}"
    )
    options.output(table.read(), args)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of posts to the topic."""
    posts = options.read_table(spark, args.source, schemas.POST_SCHEMA)
    publishing.publish(posts, options.topic(spark, args), unsent_path=args.unsent)


def load_test(spark: SparkSession, args: Namespace) -> None:
    """Publish synthetic posts to the topic."""
    posts = generate_load_test_posts(spark, args.size, STARTER_POOLS, seed=args.seed)
    publishing.publish(posts, options.topic(spark, args), unsent_path=args.unsent)


def rehearse(spark: SparkSession, args: Namespace) -> None:
    """Publish and ingest synthetic posts, then reconcile the summary counts with the topic."""
    topic = options.topic(spark, args)
    warehouse = options.warehouse(spark, args)
    scorer = options.load_scorer(spark, args)
    size = args.size
    print(
        rehearsal.run_load_test(
            spark, topic, warehouse, args.checkpoint, scorer, size, args.seed
        )
    )
    register_views(warehouse.posts.read())
    for statement in SAMPLE_CHECKS.values():
        print(statement)
        spark.sql(statement).show(truncate=60)
    rehearsal.reconcile_summary(topic, warehouse).show()


def _load_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--size", type=int, default=rehearsal.DEFAULT_SIZE, help="number of posts"
    )
    parser.add_argument(
        "--seed", type=int, default=0, help="the same seed draws the same posts"
    )


def _unsent_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--unsent", help="folder for posts that are too large for the topic"
    )


def _feed_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed", required=True, help="folder in which tweet records land"
    )
    parser.add_argument(
        "--format",
        choices=["parquet", "json"],
        default="parquet",
        help="of the feed's files",
    )


def _capture_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--keywords", default=DEFAULT_KEYWORDS, help="separated by commas"
    )
    parser.add_argument(
        "--cap", type=int, default=DEFAULT_CAP, help="posts to publish; 0 for all"
    )


def _open_output_table(spark: SparkSession, args: Namespace, name: str):
    table_cls = (BATCH_HANDLERS | MONITORS)[name]
    path = f"{args.warehouse}/{name}"
    if table_cls in _REQUIRES_RULES:
        return table_cls(spark, path, options.rules(spark, args))
    return table_cls(spark, path)


def _await_termination(job: StreamJob) -> None:
    with stop_on_signal(job.stop_request):
        job.wait()
