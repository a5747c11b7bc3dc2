"""End-to-end load test: generate, publish and ingest posts, then reconcile the counts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.jobs.publishing import PublishReport, publish
from moodwire.operators.generators import Pools, generate_load_test_posts
from moodwire.operators.scoring import Scorer
from moodwire.operators.summaries import label_summary
from moodwire.sources.starter import STARTER_POOLS
from moodwire.sources.topics import Topic
from moodwire.sources.warehouse import Warehouse
from moodwire.streaming.ingest import start_ingest
from moodwire.streaming.runner import DRAIN

DEFAULT_SIZE = 100_000


def run_load_test(
    spark: SparkSession,
    topic: Topic,
    warehouse: Warehouse,
    checkpoint: str,
    scorer: Scorer,
    size: int = DEFAULT_SIZE,
    seed: int = 0,
    pools: Pools = STARTER_POOLS,
    clock: datetime | None = None,
) -> PublishReport:
    """Publish ``size`` synthetic posts to the topic and drain it into the warehouse.

    IDs always start at 0, so a second run sends duplicates and adds no new posts.
    """
    posts = generate_load_test_posts(spark, size, pools, seed=seed, clock=clock)
    report = publish(posts, topic, unsent_path=f"{warehouse.path}/unsent_posts")
    start_ingest(topic.stream(), warehouse, checkpoint, scorer, DRAIN).wait()
    return report


def reconcile_summary(topic: Topic, warehouse: Warehouse) -> DataFrame:
    """Return the per-label summary with overall ``sent`` and ``rejected`` counts on every row.

    ``balanced`` is true when stored posts equal sent messages minus rejects and duplicates.
    """
    sent, rejected, stored = (
        table.read().select(F.count("*")).scalar()
        for table in (topic, warehouse.quarantine, warehouse.posts)
    )
    duplicates = (
        warehouse.ledger.read().select(F.zeroifnull(F.sum("duplicates"))).scalar()
    )
    counts = {
        "sent": sent,
        "rejected": rejected,
        "balanced": stored == sent - rejected - duplicates,
    }
    return label_summary(warehouse.posts.read()).withColumns(counts)
