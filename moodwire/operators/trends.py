"""Time-series sentiment aggregations of enriched posts. Posts without a timestamp are excluded.

Posts are first aggregated to one row per period. Rolling metrics explode each row into the periods
that follow it and re-aggregate, which avoids sorting the whole time series in a single partition.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.scores import POINTS_PER_UNIT, mean_score, score_to_points
from moodwire.functions.times import (
    HOUR,
    shift_timestamp,
    utc_date,
    to_whole_seconds,
    window_start,
)
from moodwire.operators.summaries import (
    LABEL_COUNT_COLUMNS,
    SUM_COLUMNS,
    label_count,
    sentiment_sums,
    polarity_sums,
    with_mean_polarity,
)
from moodwire.operators.tracking import TrackRules

WEEK_DAYS = 7
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# 2**14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def windowed_summary(posts: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Compute the post count and mean polarity per tumbling ``posted_at`` window and label."""
    start = window_start("posted_at", width).alias("window_start")
    sums = (
        posts.filter(F.isnotnull("posted_at"))
        .groupBy(start, "label")
        .agg(*polarity_sums())
    )
    end = shift_timestamp("window_start", width).alias("window_end")
    return with_mean_polarity(sums).select(
        "window_start", end, "label", "total", "avg_polarity"
    )


def daily_trend(posts: DataFrame) -> DataFrame:
    """Compute daily sentiment with its seven-day rolling mean and day-over-day change."""
    daily_sums = _with_post_date(posts).groupBy("post_date").agg(*sentiment_sums())
    rolling_sums = (
        _explode_rolling_week(daily_sums)
        .groupBy("post_date")
        .agg(
            *(
                _value_at_lag(0, F.col(name)).alias(name)
                for name in (*SUM_COLUMNS, *LABEL_COUNT_COLUMNS)
            ),
            _value_at_lag(1, mean_score()).alias("eve_polarity"),
            F.sum("total").alias("week_total"),
            F.sum("polarity_points").alias("week_points"),
        )
    )
    day_change = (
        score_to_points("avg_polarity") - score_to_points("eve_polarity")
    ) / POINTS_PER_UNIT
    return with_mean_polarity(rolling_sums.filter(F.isnotnull("total"))).select(
        "post_date",
        "total",
        *LABEL_COUNT_COLUMNS,
        "avg_polarity",
        mean_score("week_points", "week_total").alias("week_avg_polarity"),
        day_change.alias("day_change"),
    )


def negative_spike_hours(
    posts: DataFrame, min_posts: int = 10, factor: int = 2, baseline_hours: int = 24
) -> DataFrame:
    """Return hours whose share of negative posts exceeds ``factor`` times the trailing baseline."""
    hourly_counts = (
        posts.filter(F.isnotnull("posted_at"))
        .groupBy(window_start("posted_at").alias("hour"))
        .agg(F.count("*").alias("total"), label_count("negative"))
    )
    target_hour = F.timestamp_seconds(
        F.unix_seconds("hour") + F.col("age") * to_whole_seconds(HOUR)
    )

    def sum_baseline(name: str) -> Column:
        return F.sum(F.when(F.col("age") > 0, F.col(name)))

    with_baseline = (
        _explode_lags(hourly_counts, baseline_hours)
        .groupBy(target_hour.alias("window_start"))
        .agg(
            _value_at_lag(0, F.col("total")).alias("total"),
            _value_at_lag(0, F.col("negative_posts")).alias("negative_posts"),
            sum_baseline("total").alias("base_total"),
            sum_baseline("negative_posts").alias("base_negative"),
        )
    )
    # Cross-multiply to compare the shares, using decimals because the products can overflow bigint.
    current = F.col("negative_posts").cast("decimal(19,0)") * F.col("base_total")
    baseline = F.col("base_negative").cast("decimal(19,0)") * F.col("total")
    return with_baseline.filter(
        (F.col("total") >= min_posts) & (current > baseline * factor)
    )


def rule_daily_sentiment(posts: DataFrame, rules: TrackRules) -> DataFrame:
    """Compute each rule's daily sentiment and its share of all posts that day."""
    # Count every post under a null rule as well, to get the daily total in the same pass.
    rule_or_all = F.explode(F.array_append("rule_ids", F.lit(None).cast("bigint")))
    sums = (
        rules.with_rule_ids(_with_post_date(posts))
        .withColumn("rule_id", rule_or_all)
        .groupBy("rule_id", "post_date")
        .agg(*sentiment_sums())
    )
    day_total = F.max("total").over(Window.partitionBy("post_date"))
    shares = with_mean_polarity(sums).withColumn(
        "day_share", F.col("total") / day_total
    )
    return shares.filter(F.isnotnull("rule_id"))


def author_reach(posts: DataFrame) -> DataFrame:
    """Estimate daily and seven-day rolling distinct author counts per label.

    Rolling counts merge the daily HyperLogLog sketches, so the posts are scanned only once.
    """
    # Hash usernames first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("username"), _SKETCH_BITS)
    daily_sketches = (
        _with_post_date(posts.filter(F.isnotnull("username")))
        .groupBy("post_date", "label")
        .agg(F.count("*").alias("total"), sketch.alias("authors"))
    )
    rolling_counts = (
        _explode_rolling_week(daily_sketches)
        .groupBy("post_date", "label")
        .agg(
            _value_at_lag(0, F.col("total")).alias("total"),
            _value_at_lag(0, F.hll_sketch_estimate("authors")).alias("day_authors"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("week_authors"),
        )
    )
    return rolling_counts.filter(F.isnotnull("total"))


def score_quantiles(posts: DataFrame) -> DataFrame:
    """Compute approximate daily quantiles of polarity and subjectivity."""
    scores = ["polarity", "subjectivity"]
    levels = list(QUANTILES.values())
    daily_quantiles = (
        _with_post_date(posts)
        .groupBy("post_date")
        .agg(
            F.count("*").alias("total"),
            *(
                F.percentile_approx(name, levels, _QUANTILE_ACCURACY).alias(name)
                for name in scores
            ),
        )
    )
    return daily_quantiles.unpivot(
        ["post_date", "total"], scores, "score_name", "quantiles"
    ).select(
        "post_date",
        "score_name",
        "total",
        *(
            F.col("quantiles")[index].alias(name)
            for index, name in enumerate(QUANTILES)
        ),
    )


def _with_post_date(posts: DataFrame) -> DataFrame:
    return posts.filter(F.isnotnull("posted_at")).withColumn(
        "post_date", utc_date("posted_at")
    )


def _explode_lags(periods: DataFrame, max_lag: int) -> DataFrame:
    return periods.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))


def _explode_rolling_week(daily: DataFrame) -> DataFrame:
    """Replicate each row for its own date and the next six, with the lag in days as ``age``."""
    return _explode_lags(daily, WEEK_DAYS - 1).withColumn(
        "post_date", F.date_add("post_date", "age")
    )


def _value_at_lag(lag: int, value: Column) -> Column:
    """Return an aggregate that selects the value at ``lag``, or null for a period with no posts."""
    return F.max(F.when(F.col("age") == lag, value))
