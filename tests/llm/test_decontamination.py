import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.frames import create_small_df
from moodwire.llm import decontamination, leak_screen, queries
from moodwire.llm.batches import to_struct_array
from moodwire.llm.cleaning import remove_leaks
from moodwire.llm.decontamination import find_leaks
from moodwire.llm.leak_scanner import LeakScanner
from moodwire.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import get_physical_plan, collect_records, rows
from tests.llm import plain
from tests.llm.samples import ITEM_SCHEMA, documents, prose, table_rows

phrases = st.lists(st.sampled_from(["a", "A", "b", "é", "c,"]), max_size=14).map(
    " ".join
)


def test_leaks_match_brute_force(spark, corpus):
    items = table_rows(corpus, "benchmark", ("item_id", "text"))
    expected_leaks = [
        (doc_id, *plain.leaks(text, items)) for doc_id, text in table_rows(corpus)
    ]
    leaks_df = queries.benchmark_leaks(spark, corpus)
    assert rows(leaks_df) == plain.sort_rows(
        (doc_id, n_words, n_hit, len(item_ids), plain.digest(item_ids), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids in expected_leaks
    )
    assert "Exchange" not in get_physical_plan(leaks_df)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_automaton_finds_longest_match_at_each_position(items, text):
    def longest_match_length(end):
        lengths = (
            end - i for i in range(end) if any(text[i:end] in item for item in items)
        )
        return max(lengths, default=0)

    matches = SuffixAutomaton(item.encode() for item in items).matches(text.encode())
    assert [length for _, length in matches] == [
        longest_match_length(end + 1) for end in range(len(text))
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(phrases, max_size=4),
    st.lists(phrases, min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_scanner_finds_and_removes_all_leaked_windows(items, texts, window):
    item_rows = list(enumerate(items))
    scanner = LeakScanner(
        [str(n) for n, _ in item_rows], pa.array(items, pa.string()), window, 1
    )
    batch = to_struct_array(text=texts, hits=[[]] * len(texts))
    for text, result in zip(texts, scanner.scan(batch).to_pylist()):
        hit_items = sorted({hit["item"] for hit in result["hits"]})
        assert (result["n_words"], result["n_hit"], hit_items) == plain.leaks(
            text, item_rows, window
        )
        assert plain.leaks(result["clean_text"] or text, item_rows, window)[1] == 0


def test_removes_span_meeting_coverage_threshold(spark):
    benchmark_df = create_small_df(
        spark, [(7, "one two three four five six")], ITEM_SCHEMA
    )
    docs_df = documents(spark, ["É: Two, THREE four five! end", "two three"])
    redacted, unchanged = collect_records(
        find_leaks(docs_df, benchmark_df, coverage=0.5).orderBy("doc_id")
    )
    assert (
        redacted["clean_text"] == "É: […]! end"
        and unchanged["clean_text"] == "two three"
    )
    assert redacted["hits"] == [{"item": "7", "start": 1, "end": 5, "longest": 4}]


def test_drops_mostly_contaminated_document(spark):
    docs_df = documents(spark, ["a b c", "a b c d", None, "c"])
    cleaned_df = remove_leaks(
        docs_df, create_small_df(spark, [(1, "a b")], ITEM_SCHEMA)
    )
    assert rows(cleaned_df) == [(1, "[…] c d"), (2, None), (3, "c")]


def test_partitioned_benchmark_matches_single_automaton(spark, odd_corpus):
    docs_df = queries.read_table(spark, odd_corpus)
    benchmark_df = queries.read_table(spark, odd_corpus, "benchmark")
    single_df, partitioned_df = (
        find_leaks(docs_df, benchmark_df, automaton_bytes=size) for size in (10**6, 200)
    )
    assert rows(partitioned_df.drop("hits")) == rows(single_df.drop("hits"))


def test_finds_all_leaks_in_three_scans_with_many_partitions_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(leak_screen, "FILTER_SLOTS", 1)
    monkeypatch.setattr(decontamination, "BROADCAST_HIT_BYTES", 0)
    monkeypatch.setattr("moodwire.frames.BROADCAST_ROWS", 0)
    items = [(n, prose(500 + n, 3 + n % 20)) for n in range(60)]
    hot_item_texts = [f"{prose(n, 20)} {items[19][1]}" for n in range(40)]
    overlapping_texts = [
        f"{left} {right[:-30]}" for (_, left), (_, right) in zip(items, items[::-1])
    ]
    texts = [
        *hot_item_texts,
        *hot_item_texts[:1] * 40,
        *overlapping_texts,
        prose(99),
        "",
        None,
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(spark, texts)
    instrumented_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    leaks_df = find_leaks(
        instrumented_df, create_small_df(spark, items, ITEM_SCHEMA), automaton_bytes=200
    )
    expected = [(n, *plain.leaks(text, items)) for n, text in enumerate(texts)]
    assert rows(leaks_df, "doc_id", "n_words", "n_hit", "items") == expected
    assert rows_read.value == 3 * len(texts)


@pytest.mark.parametrize(
    ("coverage", "expected"),
    [(1, [(0, 0), (0, 1)]), (0.5, [(0, 0), (0, 1), (1, 0), (2, 1)])],
)
def test_candidate_pairs_require_shared_window(spark, coverage, expected):
    items = [
        (0, "one two three four"),
        (1, "Five, six"),
        (2, "seven eight nine"),
        (3, "?!"),
    ]
    texts = ["ONE two three; five six", "three four", "five", "seven", "eight", ""]
    candidates_df = leak_screen.find_candidate_pairs(
        documents(spark, texts).toDF("key", "text"),
        create_small_df(spark, items, "part bigint, text string"),
        window=3,
        coverage=coverage,
    )
    assert rows(candidates_df) == expected


def test_large_benchmark_without_words_yields_no_leaks(spark):
    benchmark_df = create_small_df(
        spark, [(n, "?!" * 20) for n in range(5)], ITEM_SCHEMA
    )
    leaks_df = find_leaks(
        documents(spark, ["a b", None]), benchmark_df, automaton_bytes=50
    )
    assert rows(leaks_df, "n_words", "n_hit", "clean_text") == [
        (0, 0, None),
        (2, 0, "a b"),
    ]
