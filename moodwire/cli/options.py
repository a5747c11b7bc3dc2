"""Shared CLI options and the helpers that resolve their values."""

import signal
import threading
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from moodwire import schemas
from moodwire.functions.scores import LOWER_THRESHOLD, UPPER_THRESHOLD
from moodwire.learning.forest import SentimentForest
from moodwire.operators.scoring import LexiconScorer, Scorer
from moodwire.operators.tracking import TrackRules
from moodwire.sources.database import DatabaseSettings, PostsDatabase
from moodwire.sources.starter import starter_lexicon
from moodwire.sources.topics import Topic, open_topic
from moodwire.sources.warehouse import Warehouse
from moodwire.streaming.runner import DEFAULT_TRIGGER, DRAIN

Option = Callable[[ArgumentParser], None]


def register_command(subparsers, handler: Callable, *options: Option) -> ArgumentParser:
    """Register ``handler(spark, args)`` as a subcommand, using its name and docstring."""
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
        formatter_class=ArgumentDefaultsHelpFormatter,
    )
    parser.set_defaults(run=handler)
    for add_option in options:
        add_option(parser)
    return parser


def topic_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic", required=True, help="kafka://host:port/name, or a folder"
    )
    parser.add_argument(
        "--topic-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option for Spark's connector, such as maxOffsetsPerTrigger=1000000",
    )


def topic(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(
        spark, args.topic, dict(pair.split("=", 1) for pair in args.topic_option)
    )


def warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the posts table and its kin"
    )
    parser.add_argument(
        "--database",
        action="store_true",
        help="keep the posts in the database that MOODWIRE_JDBC_URL names",
    )


def warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if not args.database:
        return Warehouse(spark, args.warehouse)
    settings = DatabaseSettings.configured(spark)
    if settings is None:
        raise SystemExit(
            "--database needs MOODWIRE_JDBC_URL or spark.moodwire.jdbc.url"
        )
    return Warehouse(
        spark, args.warehouse, PostsDatabase(spark, settings, args.warehouse)
    )


def lexicon_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lexicon", help="Parquet or CSV table, in place of the starter lexicon"
    )
    parser.add_argument(
        "--lower", type=float, default=LOWER_THRESHOLD, help="negative below this"
    )
    parser.add_argument(
        "--upper", type=float, default=UPPER_THRESHOLD, help="positive above this"
    )


def lexicon(spark: SparkSession, args: Namespace) -> LexiconScorer:
    lexicon_df = (
        read_table(spark, args.lexicon, schemas.LEXICON_SCHEMA)
        if args.lexicon
        else None
    )
    return LexiconScorer(lexicon_df or starter_lexicon(spark), args.lower, args.upper)


def scorer_option(parser: ArgumentParser) -> None:
    lexicon_option(parser)
    parser.add_argument(
        "--model", help="folder of a trained model, in place of any lexicon"
    )


def load_scorer(spark: SparkSession, args: Namespace) -> Scorer:
    return (
        SentimentForest.load(spark, args.model) if args.model else lexicon(spark, args)
    )


def rules_option(parser: ArgumentParser) -> None:
    parser.add_argument("--rules", help="Parquet or CSV table of rule_id and keywords")


def rules(spark: SparkSession, args: Namespace) -> TrackRules:
    if not args.rules:
        raise SystemExit("this needs the tracking rules; give --rules")
    return TrackRules(read_table(spark, args.rules, schemas.TRACK_RULE_SCHEMA))


def stream_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder from which a restart resumes"
    )
    parser.add_argument(
        "--trigger",
        type=float,
        default=DEFAULT_TRIGGER.total_seconds(),
        help="seconds between batches",
    )
    parser.add_argument(
        "--drain", action="store_true", help="work off what is there, then end"
    )


def trigger(args: Namespace) -> timedelta | None:
    return DRAIN if args.drain else timedelta(seconds=args.trigger)


def output_option(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )


def output(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=120)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or a CSV file with a header, using an explicit schema."""
    reader = spark.read.schema(schema)
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return reader.parquet(path)


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


@contextmanager
def stop_on_signal(stop_event: threading.Event) -> Iterator[threading.Event]:
    """Request a graceful shutdown on SIGINT or SIGTERM while the context is active."""
    signums = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: stop_event.set()) for signum in signums
    ]
    try:
        yield stop_event
    finally:
        for signum, handler in zip(signums, previous_handlers):
            signal.signal(signum, handler)
