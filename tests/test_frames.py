from itertools import accumulate

from pyspark.sql import functions as F

from moodwire.frames import (
    order_and_limit,
    sample_by_hash,
    create_small_df,
    with_running_total,
)
from tests.helpers import rows


def test_running_total_spans_range_partitions_and_resets_per_group(spark):
    input_rows = [(group, n, 7, 7) for group in ("a", None) for n in range(300)]
    df = create_small_df(
        spark, input_rows, "name string, n bigint, part int, before int"
    )
    actual = rows(with_running_total(df, "total", F.col("n"), ["n"], group="name"))
    prefix_sums = [0, *accumulate(range(299))]
    assert actual == [(*row, prefix_sums[row[1]]) for row in input_rows]


def test_large_limit_is_exact_with_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr("moodwire.frames.ONE_TASK_ROWS", 10)
    numbers = spark.range(1000).selectExpr("least(1000 - id, 50) AS n")
    assert rows(order_and_limit(numbers, ["n"], 600)) == [
        (min(n, 50),) for n in range(1, 601)
    ]


def test_hash_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    def collect_sample(size, num_partitions=4, seed=0):
        return rows(
            sample_by_hash(spark.range(0, 5000, 1, num_partitions), ["id"], size, seed)
        )

    assert len(collect_sample(100)) == 100 and len(collect_sample(9000)) == 5000
    assert (
        collect_sample(100)
        == collect_sample(100, num_partitions=7)
        != collect_sample(100, seed=1)
    )
    assert set(collect_sample(1)) < set(collect_sample(100))
