"""Commands for loading, maintaining and querying the posts table."""

import logging
from argparse import Namespace
from importlib import import_module

from pyspark.sql import SparkSession

from moodwire import schemas
from moodwire.cli import options
from moodwire.cli.options import (
    register_command,
    lexicon_option,
    output_option,
    rules_option,
    scorer_option,
    topic_option,
    warehouse_option,
)
from moodwire.jobs import archive, messages, recovery
from moodwire.operators import audits, propagation, summaries, trends, vocabulary
from moodwire.operators.sql_surface import (
    dialect_warning,
    register_functions,
    register_views,
)
from moodwire.sources.posts_table import PostsTable, slice_posts

logger = logging.getLogger(__name__)

_REPORTS = {
    "posts": lambda posts: posts.select(*schemas.ENRICHED_COLUMNS),
    "summary": summaries.label_summary,
    "hourly": trends.windowed_summary,
    "daily": trends.daily_trend,
    "spikes": trends.negative_spike_hours,
    "reach": trends.author_reach,
    "quantiles": trends.score_quantiles,
    "authors": summaries.author_sentiment,
    "hashtags": summaries.hashtag_sentiment,
    "mentions": summaries.mention_sentiment,
    "engagement": summaries.engagement_by_label,
    "top-posts": summaries.top_posts_per_day,
}
_LEXICON_REPORTS = {
    "top-words": vocabulary.top_words_per_label,
    "terms": vocabulary.term_contributions,
    "lexicon-gaps": vocabulary.lexicon_gaps,
    "new-terms": propagation.expand_lexicon,
}
_RULE_REPORT = "rules"
_AUDITS = {"offsets": audits.offset_gaps, "delays": audits.arrival_delays}


def add_commands(subparsers) -> None:
    parser = register_command(subparsers, load, warehouse_option, scorer_option)
    parser.add_argument(
        "--source", required=True, help="Parquet table of archived posts"
    )
    parser.add_argument(
        "--reset", action="store_true", help="start the posts table afresh"
    )

    register_command(subparsers, backlog, topic_option, warehouse_option, scorer_option)
    register_command(subparsers, rescore, warehouse_option, scorer_option)
    register_command(subparsers, compact, warehouse_option)
    register_command(subparsers, replaced_files, warehouse_option, output_option)
    register_command(
        subparsers, recover, warehouse_option, scorer_option, output_option
    )

    parser = register_command(
        subparsers, sql, warehouse_option, lexicon_option, output_option
    )
    parser.add_argument("statement", help="Spark SQL over posts and post_summary")

    parser = register_command(
        subparsers,
        report,
        warehouse_option,
        lexicon_option,
        rules_option,
        output_option,
    )
    parser.add_argument("name", choices=[*_REPORTS, *_LEXICON_REPORTS, _RULE_REPORT])
    parser.add_argument(
        "--start", type=options.instant, help="only posts from this time on"
    )
    parser.add_argument(
        "--end", type=options.instant, help="only posts before this time"
    )
    parser.add_argument(
        "--label", choices=schemas.LABELS, help="only posts with this label"
    )

    parser = register_command(subparsers, audit, topic_option, output_option)
    parser.add_argument("name", choices=_AUDITS)

    register_command(subparsers, reconcile, topic_option, warehouse_option)

    parser = register_command(subparsers, query, output_option)
    parser.add_argument(
        "name", help="module and function, such as reports.post_summary"
    )
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")


def load(spark: SparkSession, args: Namespace) -> None:
    """Load an archive into the posts table."""
    posts = options.read_table(spark, args.source, schemas.POST_SCHEMA)
    warehouse = options.warehouse(spark, args)
    scorer = options.load_scorer(spark, args)
    archive.load_archive(posts, warehouse, scorer, args.reset)
    if not args.database:
        # Run this eagerly so the next ingest batch does not incur the cost.
        warehouse.posts.file_ids()


def backlog(spark: SparkSession, args: Namespace) -> None:
    """Merge the topic's entire backlog into the posts table in a single batch."""
    warehouse = options.warehouse(spark, args)
    scorer = options.load_scorer(spark, args)
    messages.store_backlog(options.topic(spark, args).read(), warehouse, scorer)


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore all stored posts with a different lexicon or model."""
    archive.rescore(_parquet_table(spark, args), options.load_scorer(spark, args))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the posts table's small files into larger ones."""
    archive.compact(_parquet_table(spark, args))


def replaced_files(spark: SparkSession, args: Namespace) -> None:
    """List posts table files that were superseded by a reset or rewrite and can be deleted."""
    stale_files = _parquet_table(spark, args).files().filter("NOT is_live")
    options.output(stale_files.select("path", "length"), args)


def recover(spark: SparkSession, args: Namespace) -> None:
    """Store quarantined posts that can be repaired and report the outcome for each message."""
    warehouse = options.warehouse(spark, args)
    scorer = options.load_scorer(spark, args)
    outcomes = recovery.recover_posts(
        warehouse.quarantine.read(), warehouse.posts, scorer
    )
    options.output(outcomes, args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL against the posts and post_summary views, with the text functions registered."""
    if warning := dialect_warning(args.statement):
        logger.warning(warning)
    register_views(options.warehouse(spark, args).posts.read())
    register_functions(spark, options.lexicon(spark, args))
    options.output(spark.sql(args.statement), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on the stored posts, optionally filtered by time range and label."""
    all_posts = options.warehouse(spark, args).posts.read()
    posts = slice_posts(all_posts, args.start, args.end, args.label)
    if args.name == _RULE_REPORT:
        result = trends.rule_daily_sentiment(posts, options.rules(spark, args))
    elif args.name in _LEXICON_REPORTS:
        result = _LEXICON_REPORTS[args.name](posts, options.lexicon(spark, args))
    else:
        result = _REPORTS[args.name](posts)
    options.output(result, args)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Check the topic for lost or late messages."""
    options.output(_AUDITS[args.name](options.topic(spark, args).read()), args)


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Show the latest daily ledger entries and reconcile the topic with the warehouse."""
    warehouse = options.warehouse(spark, args)
    messages.daily_ledger(warehouse).orderBy("received_date", ascending=False).show()
    messages.reconcile(options.topic(spark, args).read(), warehouse).show()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query from moodwire.plans."""
    module_name, _, function_name = args.name.partition(".")
    try:
        query_fn = getattr(
            import_module(f"moodwire.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise SystemExit(f"moodwire.plans has no query {args.name}") from None
    options.output(query_fn(spark, args.data_dir), args)


def _parquet_table(spark: SparkSession, args: Namespace) -> PostsTable:
    if args.database:
        raise SystemExit("only a Parquet posts table can be rewritten")
    return options.warehouse(spark, args).posts
