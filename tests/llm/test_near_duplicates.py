import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodwire.frames import create_small_df
from moodwire.llm import linking, queries
from moodwire.llm.components import connected_components
from moodwire.llm.linking import spanning_forest
from moodwire.llm.minhash import MinHash
from moodwire.llm.near_duplicates import near_duplicate_groups
from tests.helpers import rows
from tests.llm import plain
from tests.llm.samples import (
    documents,
    replace_words,
    edge_case_texts,
    prose,
    table_rows,
)


def numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def test_duplicate_groups_match_brute_force(spark, corpus):
    actual = rows(queries.duplicate_groups(spark, corpus))
    assert actual == plain.duplicate_groups(table_rows(corpus))


def test_large_groups_match_brute_force_with_tiling_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("moodwire.frames.BROADCAST_ROWS", 0)
    rng = random.Random(0)
    near_duplicates = [
        replace_words(prose(1, 200), rng.randrange(200), mark=n) for n in range(80)
    ]
    borderline = [
        replace_words(prose(2), *rng.sample(range(0, 120, 10), 2)) for _ in range(80)
    ]
    outliers = [
        replace_words(prose(1, 200), *rng.sample(range(200), 4), mark=n)
        for n in range(20)
    ]
    chain = [numbered_words(7 * n, 7 * n + 100) for n in range(30)]
    # The first pair shares exactly 85 of 100 shingles; the second pair shares 84.
    spans = [(1000, 1104), (1000, 1089), (2000, 2104), (2000, 2088)]
    texts = [
        *near_duplicates,
        *borderline,
        *outliers,
        *chain,
        *(numbered_words(*span) for span in spans),
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(documents(spark, texts), block_bytes=8000)
    assert rows(groups_df) == plain.duplicate_groups(enumerate(texts))


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    second_pass_block_counts = []
    original_link_tiles = linking._link_tiles

    def spy_link_tiles(members_df, *args):
        if "rest_blocks" in members_df.columns:
            second_pass_block_counts.append(max(rows(members_df, "rest_blocks"))[0])
        return original_link_tiles(members_df, *args)

    monkeypatch.setattr(linking, "_link_tiles", spy_link_tiles)
    pages = [f"{prose(0, 200)} {prose(n, 25)}" for n in range(1, 200)]
    texts = [*pages, *(replace_words(page, 100) for page in pages[:2])]
    actual = rows(near_duplicate_groups(documents(spark, texts), block_bytes=20_000))
    assert actual == plain.duplicate_groups(enumerate(texts))
    assert [row[2] for row in actual[-2:]] == [0, 1] and max(
        second_pass_block_counts
    ) <= 2


def test_long_revision_chain_compares_only_neighbours(spark, monkeypatch):
    exploded_row_counts = []
    original_link_tiles = linking._link_tiles

    def spy_link_tiles(members_df, tiles, *args):
        exploded_row_counts.append(members_df.select(F.explode(tiles)).count())
        return original_link_tiles(members_df, tiles, *args)

    monkeypatch.setattr(linking, "_link_tiles", spy_link_tiles)
    # Shifting by three words gives a Jaccard similarity of 0.94; shifting by ten gives 0.81.
    steps = [3 if n % 10 == 1 else 10 for n in range(1500)]
    chain = [numbered_words(start, start + 100) for start in accumulate(steps)]
    near_duplicates = [replace_words(prose(1, 100), 99, mark=n) for n in range(60)]
    groups_df = near_duplicate_groups(
        documents(spark, chain + near_duplicates), block_bytes=10_000
    )
    expected = [n - (step == 3) for n, step in enumerate(steps)] + [len(chain)] * len(
        near_duplicates
    )
    assert rows(groups_df, "doc_id", "component_id") == list(enumerate(expected))
    assert max(exploded_row_counts) < 42 * len(chain)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 50, 90])
def test_jaccard_estimate_corrects_for_hash_collisions(bits, shared):
    minhash, estimates = MinHash(bits=bits), []
    for start in range(0, 40_000, 1000):
        pair = [
            numbered_words(start + shift, start + shift + 104)
            for shift in (0, 100 - shared)
        ]
        signatures = minhash.sketch(pa.array(pair)).field("signature")
        assert len(signatures[0].as_py()) == 32 * bits
        left, right = minhash.unpack(signatures)
        estimates.append(minhash.estimates(left, right[None]))
    assert np.mean(estimates) == pytest.approx(shared / (200 - shared), abs=0.03)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(edge_case_texts | st.text("ab ", max_size=40), min_size=1, max_size=60))
def test_shingle_counts_and_exact_jaccard_check_match_python_sets(texts):
    minhash = MinHash(percent=60)
    shingle_sets = [plain.shingles(text) for text in texts]
    assert minhash.sketch(pa.array(texts)).field("n_shingles").to_pylist() == list(
        map(len, shingle_sets)
    )
    actual = minhash.are_alike(pa.array(texts))(0, np.arange(1, len(texts)))
    assert list(actual) == [
        100 * len(shingle_sets[0] & s) >= 60 * len(shingle_sets[0] | s)
        for s in shingle_sets[1:]
    ]


def test_spanning_forest_uses_one_comparison_and_edge_per_duplicate():
    comparisons = []

    def match_all(node, candidates):
        comparisons.extend(candidates)
        return np.ones(len(candidates), bool)

    assert (
        len(list(spanning_forest(np.arange(5000), match_all)))
        == len(comparisons)
        == 4999
    )


@pytest.mark.parametrize("links_per_task", [10**6, 100])
def test_connected_components_of_path_and_star_graphs(spark, links_per_task):
    ids = random.Random(0).sample(range(-1000, 1000), 600)
    edges = [*zip(ids[:199], ids[1:200]), *((ids[200], leaf) for leaf in ids[201:400])]
    edges += [*zip(ids[400:500], ids[500:]), edges[0], (ids[0], ids[0])]
    components_df = connected_components(
        create_small_df(spark, edges, "one long, other long"), links_per_task
    )
    assert rows(components_df) == sorted(plain.components(ids, edges).items())
