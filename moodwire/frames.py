"""Common DataFrame utilities shared across the library."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from functools import cache

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire.folders import materialize

# At this row count, a hash table with a few numeric columns takes tens of megabytes.
BROADCAST_ROWS = 500_000
ONE_TASK_ROWS = 100_000
# Each daily counter is evaluated for every row, so prefer a groupBy beyond this many days.
MAX_COUNTED_DAYS = 100


@cache
def parse_schema(schema: str) -> StructType:
    """Parse a DDL schema string. Cached to avoid a JVM call on every micro-batch."""
    return StructType.fromDDL(schema)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    fields = parse_schema(schema)
    casts = (f"CAST({f.name} AS {f.dataType.simpleString()}) {f.name}" for f in fields)
    return df.selectExpr(*casts)


def to_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Convert tuples to an Arrow table with the given DDL schema."""
    spark_schema = parse_schema(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows that can be read without a Python worker."""
    df = spark.createDataFrame(to_arrow_table(rows, schema), parse_schema(schema))
    return df if rows else df.limit(0)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Meant for narrow, materialized tables."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not already in ``df`` (case-insensitive)."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expression: Column
) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into a filter once per reference. Wrapping
    the expression in a generator prevents this.
    """
    return df.withColumn(output_col, F.explode(F.array(expression)))


def explode_without_recompute(df: DataFrame, array_col: str, name: str) -> DataFrame:
    """Explode an expensive array column into one row per non-null element and drop the array.

    With a plain ``explode``, Spark infers a filter on the array, which would recompute it.
    """
    return (
        df.withColumn(name, F.explode_outer(array_col))
        .where(F.isnotnull(name))
        .drop(array_col)
    )


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key``, keeping the entire first row by ``order_by`` (nulls last).

    Partial aggregation reduces rows in each task before the shuffle, so even a key with billions
    of duplicates causes no skew. The remaining columns break ties.
    """
    value_cols = [name for name in df.columns if name != key]
    first_df = df.groupBy(key).agg(
        F.min(sortable_row_struct(value_cols, order_by)).alias("_row")
    )
    return first_df.selectExpr(
        *(name if name == key else f"_row.{name}" for name in df.columns)
    )


def sortable_row_struct(columns: Sequence[str], order_by: Sequence[str]) -> Column:
    """Pack columns into a struct that sorts by ``order_by`` (nulls last), then by the rest."""
    sort_exprs = [f"{name} IS NULL AS no_{name}, {name}" for name in order_by]
    other_cols = [name for name in columns if name not in order_by]
    return F.expr(f"struct({', '.join([*sort_exprs, *other_cols])})")


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``place``.

    For ``n`` up to 1,000, Spark also applies the limit in each task before the shuffle, so a large
    group is never shuffled in full to one partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def order_and_limit(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows, sorted in a single partition if ``n <= ONE_TASK_ROWS``.

    A limit already yields one partition. The explicit coalesce stops Spark from pushing later
    projections below it, which would force a full sort. Larger limits use range partitioning.
    """
    if n <= ONE_TASK_ROWS:
        return df.orderBy(*order_by).limit(n).coalesce(1)
    index_col = unique_column_name(df, "earlier_rows")
    indexed_df = with_running_total(materialize(df), index_col, F.lit(1), order_by)
    return materialize(indexed_df.where(F.col(index_col) < n).drop(index_col))


def sample_by_hash(
    df: DataFrame, key_cols: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Deterministically sample the ``n`` rows with the lowest hash of the unique ``key_cols``.

    A hash threshold first filters the input to slightly more than ``n`` rows, so the tasks emit
    about ``n`` rows in total rather than ``n`` each.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(*key_cols, F.lit(seed)), 1)
    fraction = (n + 10 * math.sqrt(n) + 20) / max(1, df.count())
    return order_and_limit(
        df.where(key_hash <= fraction * 2**63), [key_hash, *key_cols], n
    )


def rank_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows overall, with a 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return order_and_limit(df, order_by, n).select(row_number.alias("place"), "*")


def repartition_by_salted_range(
    df: DataFrame, order_by: Sequence[Column | str], tasks: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by``, with a salt to spread skewed keys across partitions.

    The salt is the row position, so the input must come directly from files or a topic, which a
    retried task reads in the same order. If ``tasks`` is omitted, Spark picks the partition count.
    """
    salt = unique_column_name(df, "_position")
    salted_df = df.withColumn(salt, F.monotonically_increasing_id())
    return salted_df.repartitionByRange(
        *([tasks] if tasks else []), *order_by, salt
    ).drop(salt)


def with_running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    order_by: Sequence[Column | str],
    group: str = "",
) -> DataFrame:
    """Add a running total of ``amount`` that excludes the current row, optionally per ``group``.

    To avoid sending a whole group to one task, rows are range-partitioned and offset by the totals
    of the preceding partitions. The partitions are materialized because their bounds are sampled.
    """
    part_col = unique_column_name(df, "part")
    offset_col = unique_column_name(df, "before")
    keys = [group] if group else []
    ranged_df = repartition_by_salted_range(df, [*keys, *order_by])
    ranged_df = materialize(
        ranged_df.withColumn(part_col, F.struct(*keys, F.spark_partition_id()))
    )
    offset_window = Window.partitionBy(*(F.col(part_col)[key] for key in keys)).orderBy(
        part_col
    )
    row_window = Window.partitionBy(part_col).orderBy(*order_by)

    def sum_preceding(column: Column, window: WindowSpec) -> Column:
        return (
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - column
        )

    totals_df = ranged_df.groupBy(part_col).agg(F.sum(amount).alias(offset_col))
    offsets_df = totals_df.withColumn(
        offset_col, sum_preceding(F.col(offset_col), offset_window)
    )
    total = F.col(offset_col) + sum_preceding(amount, row_window)
    return (
        ranged_df.join(offsets_df, part_col)
        .withColumn(name, total)
        .drop(part_col, offset_col)
    )


def compute_num_tasks(
    spark: SparkSession, size: int, min_size: int = 2000, max_size: int = 500_000
) -> int:
    """Return a task count, targeting one per core with ``min_size`` to ``max_size`` items each.

    The defaults assume that ``size`` is a number of posts.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, size // min_size)
    return max(1, parallelism, math.ceil(size / max_size))


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row by writing to the noop sink."""
    df.write.format("noop").mode("append").save()


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return ``df`` with a row count metric, and a function to read it after the first action."""
    observation = Observation()
    # Default to 0: Spark optimizes the metric away when it knows the plan is empty.
    return df.observe(
        observation, F.count("*").alias("n")
    ), lambda: observation.get.get("n", 0)


def observe_daily_counts(
    df: DataFrame, date_expr: Column, days: Sequence[date | None]
) -> tuple[DataFrame, Callable[[], Counter]]:
    """Like ``observe_row_count``, but per day. ``days`` must be a short, non-empty sequence."""
    observation = Observation()
    name = unique_column_name(df, "day")
    literals = (f"DATE '{day}'" if day else "NULL" for day in days)
    metrics = (
        F.expr(f"count_if({name} <=> {day}) AS n{i}") for i, day in enumerate(literals)
    )

    def get_counts() -> Counter:
        observed = observation.get
        return Counter({day: observed.get(f"n{i}", 0) for i, day in enumerate(days)})

    return (
        df.withColumn(name, date_expr).observe(observation, *metrics).drop(name),
        get_counts,
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable], threads: int = 4
) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for every action before raising the first error, so none is left running.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
