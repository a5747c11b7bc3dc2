import pytest
from pyspark.sql import functions as F

from moodwire.folders import (
    SHARED_FOLDER_SETTING,
    Folder,
    VersionedOutput,
    materialize,
    replace_table,
)
from moodwire.frames import create_small_df
from moodwire.sources.batch_tables import AppendTable, KeyedTable, StateStore
from tests.helpers import list_files_recursive, rows

SCHEMA = "name string, total bigint"


@pytest.fixture
def totals(spark):
    return lambda **counts: create_small_df(spark, list(counts.items()), SCHEMA)


def with_injected_failure(df):
    return df.repartition(2).filter(
        F.assert_true(F.col("total") < 0, "made to fail").isNull()
    )


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path, totals):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert rows(table.read()) == []
    with pytest.raises(Exception, match="made to fail"):
        table.append("one", with_injected_failure(totals(a=1)))
    assert list_files_recursive(tmp_path) == set()
    for batch_id in ("one", "one", "two"):
        table.append(batch_id, totals(a=1))
    table.append_any("three", totals())
    assert rows(table.read()) == [("a", 1, "one"), ("a", 1, "two")]
    assert not table.holds("three")


def test_totals_are_correct_after_replay_compaction_and_restart(
    spark, tmp_path, totals
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], parts_per_merge=2)

    for batch_id, increments in enumerate(
        [{"a": 1, "b": 10}, {"a": 2}, {}, {"c": -1}, {"b": 5}]
    ):
        open_table().add(f"batch-{batch_id}", totals(**increments))
        open_table().add(f"batch-{batch_id}", totals(**increments))
    assert rows(open_table().read()) == [("a", 3), ("b", 15), ("c", -1)]
    assert (
        len({file.rpartition("/")[0] for file in open_table().read().inputFiles()}) == 2
    )
    open_table().upsert("correction", totals(b=0))
    assert rows(open_table().read()) == [("a", 3), ("b", 0), ("c", -1)]


def test_cleanup_removes_only_superseded_parts_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("moodwire.sources.batch_tables.SUPERSEDED_PARTS_KEPT", 2)
    StateStore(spark, str(tmp_path)).save("earlier-run", step=-1)
    store = StateStore(spark, str(tmp_path))
    for step in range(6):
        store.save(f"batch-{step}", step=step)
    assert store.facts() == {"step": 5}
    retained_batches = [
        name.rpartition("_")[2] for name in Folder(spark, str(tmp_path)).names()
    ]
    assert retained_batches == ["earlier-run", "batch-3", "batch-4", "batch-5"]


def test_failed_replacement_preserves_previous_version(spark, tmp_path, totals):
    first_version_df = replace_table(totals(a=1), str(tmp_path))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(with_injected_failure(totals(b=1)), str(tmp_path))
    assert VersionedOutput(spark, str(tmp_path)).latest_number() == 1
    assert rows(replace_table(totals(c=1), str(tmp_path))) == [("c", 1)]
    assert rows(first_version_df) == [("a", 1)]


def test_second_concurrent_commit_to_same_entry_fails(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError), folder.publishing("entry"):
        with folder.publishing("entry") as concurrent_staging_dir:
            concurrent_staging_dir.write_text("note", "first")
    assert (folder / "entry").read_text("note") == "first"


def test_materialize_writes_to_configured_directory(spark, totals):
    materialized_df = materialize(totals(a=1))
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert rows(materialized_df) == [("a", 1)]
    assert all(
        shared_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
