"""Setup and output helpers shared by the queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.folders import create_temp_folder
from moodwire.jobs.archive import load_archive
from moodwire.operators.intake import (
    MESSAGE_ORDER,
    delivery_order,
    deduplicate_archive_posts,
    deduplicate_archive_texts,
)
from moodwire.operators.scoring import LexiconScorer, enrich
from moodwire.schemas import ENRICHED_COLUMNS
from moodwire.sources.database import DatabaseSettings, PostsDatabase
from moodwire.sources.inputs import SCHEMAS, Inputs
from moodwire.sources.replay import Replay
from moodwire.sources.warehouse import Warehouse

REPLAY_BATCHES = 2


def lexicon_scorer(inputs: Inputs, table_name: str = "lexicon") -> LexiconScorer:
    return LexiconScorer(inputs.table(table_name))


def stored_posts(inputs: Inputs) -> DataFrame:
    """Return the rows an archive load would store, without writing a table."""
    return enrich(
        deduplicate_archive_posts(inputs.table("raw_posts")), lexicon_scorer(inputs)
    )


def archive_texts(inputs: Inputs) -> DataFrame:
    """Return only ``id``, ``posted_at`` and ``text`` for the deduplicated archive posts."""
    return deduplicate_archive_texts(inputs.table("raw_posts"))


def scored_texts(inputs: Inputs) -> DataFrame:
    """Return the scored archive posts without the author and engagement columns."""
    return enrich(archive_texts(inputs), lexicon_scorer(inputs))


def create_warehouse(inputs: Inputs) -> Warehouse:
    return Warehouse(inputs.spark, create_temp_folder(inputs.spark, "warehouse"))


def create_database_warehouse(inputs: Inputs) -> Warehouse:
    """Create a warehouse that stores posts in the configured database, or a new embedded one."""
    spark = inputs.spark
    folder = create_temp_folder(inputs.spark, "warehouse")
    settings = DatabaseSettings.configured(spark) or DatabaseSettings.embedded(spark)
    return Warehouse(spark, folder, PostsDatabase(spark, settings, folder))


def create_loaded_warehouse(inputs: Inputs) -> Warehouse:
    """Create a warehouse and load the archive into it."""
    warehouse = create_warehouse(inputs)
    load_archive(inputs.table("raw_posts"), warehouse, lexicon_scorer(inputs))
    return warehouse


def create_replay(inputs: Inputs, table_name: str, batches: int) -> Replay:
    """Create an empty replay of ``post_messages`` or ``tweets``, sized for the batch count."""
    order = delivery_order() if table_name == "tweets" else MESSAGE_ORDER
    return Replay(
        inputs.spark,
        SCHEMAS[table_name],
        order,
        files_per_batch=inputs.tasks(table_name, batches),
    )


def replay_as_stream(
    inputs: Inputs, table_name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay all of ``post_messages`` or ``tweets`` as a stream, in arrival order.

    A large table is split into more than ``batches`` micro-batches so that each can be cached.
    """
    batches = max(batches, inputs.cacheable_parts(table_name))
    replay = create_replay(inputs, table_name, batches)
    replay.add(inputs.table(table_name), batches)
    return replay.stream()


def with_token_count(posts: DataFrame) -> DataFrame:
    """Select the enriched post columns, replacing ``tokens`` with ``token_count``."""
    token_count = F.size("tokens").alias("token_count")
    return posts.select(
        *(token_count if name == "tokens" else name for name in ENRICHED_COLUMNS)
    )
