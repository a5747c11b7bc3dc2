"""Test the physical plan properties that determine query performance at scale."""

import re

import pytest

from moodwire.operators.scoring import enrich
from moodwire.plans import evaluation, intake, reports, scoring
from moodwire.sources.inputs import Inputs
from tests.helpers import get_physical_plan


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_post_summary_prunes_columns_and_partitions(spark, odd_dir):
    plan = get_physical_plan(reports.post_summary(spark, odd_dir))
    assert "ReadSchema: struct<polarity:double>" in plan and "Join" not in plan
    assert re.search(r"PartitionFilters: .*version#\d+ > greatest", plan)


def test_sql_functions_are_inlined_and_tokenize_in_one_projection(spark, odd_dir):
    plan = get_physical_plan(scoring.sql_score_tweets(spark, odd_dir))
    assert set(operators(plan)) == {"Scan", "ColumnarToRow", "Project"}
    assert sum("array_remove(split(" in line for line in plan.splitlines()) == 1


def test_filters_partial_deduplication_and_partial_top_n_run_before_shuffle(
    spark, odd_dir
):
    plan = get_physical_plan(reports.top_posts_per_day(spark, odd_dir))
    assert "partial_min(" in plan and "row_number(), 5, Partial" in plan
    assert "PushedFilters: [IsNotNull(id), IsNotNull(text)]" in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.preview_posts,
        evaluation.sample_accuracy,
        evaluation.first_misclassifications,
    ],
    ids=lambda query: query.__name__,
)
def test_limit_avoids_global_sort_and_runs_before_scoring(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert "rangepartitioning" not in plan
    assert plan.index(") TakeOrderedAndProject") < plan.index("array_remove(split(")


def test_unused_columns_are_pruned(spark, odd_dir):
    assert "payload" not in get_physical_plan(intake.topic_offset_audit(spark, odd_dir))
    read_schema = "ReadSchema: struct<text:string,expected_label:string>"
    assert read_schema in get_physical_plan(evaluation.confusion_matrix(spark, odd_dir))


def test_input_column_filters_are_pushed_down_through_scorer(spark, odd_dir, scorer):
    posts = enrich(Inputs(spark, odd_dir).table("raw_posts"), scorer)
    plan = get_physical_plan(posts.filter("like_count > 5 AND label = 'negative'"))
    assert (
        "GreaterThan(like_count,5)" in plan and plan.count("array_remove(split(") == 1
    )
