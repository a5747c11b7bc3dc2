from collections import Counter

import pytest

from moodwire.llm import queries
from moodwire.llm.sharding import assign_shards, build_lookup_table, shard_names
from tests.helpers import get_physical_plan, rows
from tests.llm import plain
from tests.llm.samples import table_rows


def test_writes_each_row_to_shard_mapped_to_its_slot(spark, corpus):
    actual = rows(queries.sharded_documents(spark, corpus))
    lookup_table = build_lookup_table(shard_names(32))
    expected = [
        (doc_id, len((text or "").encode())) for doc_id, text in table_rows(corpus)
    ]
    assert plain.sort_rows((row[0], row[3]) for row in actual) == plain.sort_rows(
        expected
    )
    assert all(shard == lookup_table[slot] for _, shard, slot, _ in actual)
    assert len({row[:2] for row in actual}) == len({row[0] for row in actual})


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(shard_names(10), 1009)
    assert set(Counter(lookup_table).values()) == {100, 101}
    assert build_lookup_table(reversed(shard_names(10)), 1009) == lookup_table


def test_adding_shard_rebalances_with_few_extra_reassignments():
    before = build_lookup_table(shard_names(20))
    after = build_lookup_table(shard_names(21))
    reassignments = Counter(
        new == "s00020" for old, new in zip(before, after) if old != new
    )
    assert (
        reassignments[True] == len(after) // 21
        and reassignments[False] < len(after) / 100
    )


@pytest.mark.parametrize(("count", "size"), [(3, 100), (0, 101), (8, 7), (1, 1)])
def test_rejects_invalid_shard_count_or_table_size(count, size):
    with pytest.raises(ValueError):
        build_lookup_table(shard_names(count), size)


def test_shard_assignment_is_balanced_and_avoids_shuffle(spark):
    sharded_df = assign_shards(
        spark.range(40_000), shard_names(4), key="id", table_size=401
    )
    assert "hashpartitioning" not in get_physical_plan(
        sharded_df
    ) and "BroadcastHashJoin" in get_physical_plan(sharded_df)
    assert all(
        9500 < size < 10_500 for _, size in rows(sharded_df.groupBy("shard").count())
    )
