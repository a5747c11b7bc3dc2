"""Reprocessing of quarantined messages that were rejected for minor, repairable errors."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.folders import materialize
from moodwire.frames import broadcast_if_small
from moodwire.jobs.storing import (
    RECOVERY_BATCH,
    Offer,
    deduplicate_against_store,
    repartition_for_write,
)
from moodwire.operators.intake import MESSAGE_ORDER, filter_valid, repair_messages
from moodwire.operators.scoring import Scorer, enrich
from moodwire.schemas import POST_COLUMNS, SCORE_COLUMNS
from moodwire.sources.posts_table import PostStore

logger = logging.getLogger(__name__)

_POSITION_COLUMNS = ["partition_id", "msg_offset"]


def recover_posts(
    quarantine_df: DataFrame, store: PostStore, scorer: Scorer
) -> DataFrame:
    """Store the quarantined messages that ``repair_messages`` can fix, and report every outcome.

    Returns one row per message with its partition, offset, original ``reason`` and ``outcome``:
    ``rejected`` if it is still invalid, ``duplicate`` if its id is already stored or added by an
    earlier message, otherwise ``added``, in which case the row includes the stored post's columns.

    Existing posts and the quarantine are not modified. Every run uses the same batch name, so
    rerunning or resuming creates no duplicates and returns the same report.
    """
    repaired_df = materialize(
        repair_messages(quarantine_df.withColumnRenamed("reason", "first_reason"))
    )
    valid_df = filter_valid(repaired_df).select(*MESSAGE_ORDER, *POST_COLUMNS)
    stats = Offer.of(repaired_df)
    deduped_df = deduplicate_against_store(
        valid_df, MESSAGE_ORDER, stats, store, RECOVERY_BATCH
    )
    posts_df = materialize(enrich(repartition_for_write(deduped_df, stats), scorer))
    if not (new_df := posts_df.filter("is_new")).isEmpty():
        recovered_count = store.append(new_df, RECOVERY_BATCH, ids=new_df)
        logger.info("%d posts recovered from the quarantine", recovered_count)

    stored_df = store.read().select(*POST_COLUMNS, *SCORE_COLUMNS)
    added_df = stored_df.join(
        broadcast_if_small(posts_df.select("id", *_POSITION_COLUMNS)), "id"
    )
    status_df = repaired_df.select(
        *_POSITION_COLUMNS, "first_reason", F.isnull("reason").alias("is_valid")
    )
    outcome = F.when(~F.col("is_valid"), "rejected").when(F.isnull("id"), "duplicate")
    return status_df.join(added_df, _POSITION_COLUMNS, "left").select(
        *_POSITION_COLUMNS,
        F.col("first_reason").alias("reason"),
        outcome.otherwise("added").alias("outcome"),
        *stored_df.columns,
    )
