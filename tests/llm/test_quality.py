import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.frames import create_small_df
from moodwire.llm import quality, queries
from moodwire.llm.isolation_forest import IsolationForest
from moodwire.llm.quality import assess_quality, fit_quality_model
from moodwire.llm.text_statistics import compute_rule_statistics
from tests.helpers import rows
from tests.llm import plain
from tests.llm.samples import (
    LABEL_SCHEMA,
    documents,
    edge_case_texts,
    prose,
    table_rows,
)

repetitive_texts = st.text("ab \n\r", max_size=80)


def test_counts_and_base_rules_match_brute_force(spark, corpus):
    actual = rows(queries.quality_verdicts(spark, corpus))
    counts = [(doc_id, *plain.rule_counts(text)) for doc_id, text in table_rows(corpus)]
    expected = [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in counts]
    assert [row[:7] for row in actual] == plain.sort_rows(expected)
    assert not any(base_failed and is_kept for *_, base_failed, is_kept, _ in actual)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(edge_case_texts | repetitive_texts, min_size=1, max_size=5))
def test_statistics_are_independent_of_other_rows_in_batch(texts):
    counts, ratios = compute_rule_statistics(pa.array(texts))
    assert list(zip(*counts.values())) == [plain.rule_counts(text) for text in texts]
    assert ((0 <= ratios) & (ratios <= 1)).all()


def test_anomaly_score_increases_with_distance_even_for_constant_feature():
    inliers = np.column_stack(
        [np.random.default_rng(0).uniform(0.4, 0.5, 500), np.zeros(500)]
    )
    points = np.array([[0.45, 0], [0.45, 0.1], [0.45, 0.9], [1, 1]])
    scores = IsolationForest.fit(inliers).score(points)
    assert (np.diff(scores) > 0).all()
    assert np.array_equal(scores, IsolationForest.fit(inliers).score(points))


def test_predictions_match_held_out_labels(spark, medium_dir):
    docs_df, labels_df = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    holdout_df = assess_quality(docs_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    predictions = rows(holdout_df.filter("NOT base_failed"), "quality", "kept")
    for label in (0, 1):
        assert (
            np.mean(
                [
                    is_kept == label
                    for true_label, is_kept in predictions
                    if true_label == label
                ]
            )
            >= 0.95
        )


def test_labels_calibrate_threshold_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(quality, "BROADCAST_ROWS", 0)
    uppercase_text = prose(98).upper()
    symbol_heavy_text = prose(99).replace(" ", " *** ")
    docs_df = documents(
        spark,
        [uppercase_text, uppercase_text, symbol_heavy_text, *map(prose, range(40))],
    )

    def get_rejected_ids(uppercase_label: int) -> list[tuple]:
        labels_df = create_small_df(
            spark, [(0, uppercase_label), *((n, 1) for n in range(3, 43))], LABEL_SCHEMA
        )
        model = fit_quality_model(docs_df, labels_df, fit_rows=30)
        return rows(assess_quality(docs_df, model).filter("NOT kept"), "doc_id")

    assert get_rejected_ids(0) == [(0,), (1,), (2,)]
    assert not {(0,), (1,)} & set(get_rejected_ids(1))


def test_only_base_rules_apply_without_labels(spark):
    docs_df = documents(spark, [prose(0), prose(1).upper(), "short"])
    assessed_df = assess_quality(
        docs_df, fit_quality_model(docs_df, create_small_df(spark, [], LABEL_SCHEMA))
    )
    assert rows(assessed_df, "doc_id", "kept") == [(0, True), (1, True), (2, False)]
