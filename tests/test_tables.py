from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelwright import scratch
from reelwright.filesystem import FileSystem
from reelwright.operators import skew
from reelwright.operators.reshape import create_literal_df
from reelwright.sources import keyed, tables
from reelwright.sources.keyed import KeyedTable
from reelwright.sources.tables import Batch, FolderTable
from tests.support.compare import assert_same_rows


@pytest.fixture
def folder_table(spark, tmp_path):
    return FolderTable(spark, str(tmp_path), "target")


def test_append_is_idempotent_per_writer_and_batch_id(spark, folder_table):
    batches = [
        Batch("stream", 0),
        Batch("stream", 0),
        Batch("stream", 1),
        Batch("files", 0),
        Batch("stream", 1),
    ]
    assert [folder_table.append(spark.range(2), batch) for batch in batches] == [
        2,
        0,
        2,
        2,
        0,
    ]
    assert folder_table.count() == 6


def test_compaction_preserves_upserts_and_deletes(spark, folder_table, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_UNCOMPACTED_PARTS", 3)
    table, expected = KeyedTable(folder_table, ["key"], deleted="gone"), {}
    for step in range(8):
        changes = [
            (step % 3 or None, step, False),
            (10 + step // 2, step, step % 4 == 1),
        ]
        table.merge(
            create_literal_df(spark, changes, "key int, value int, gone boolean")
        )
        expected |= {key: (value, is_deleted) for key, value, is_deleted in changes}
        assert len(folder_table.parts()) <= 4

    expected_rows = [
        (key, value) for key, (value, is_deleted) in expected.items() if not is_deleted
    ]
    assert_same_rows(table.read(), expected_rows)
    monkeypatch.setattr(skew, "TASK_BYTES", 0)
    assert_same_rows(table.read(), expected_rows)
    assert_same_rows(
        table.read(only=create_literal_df(spark, [(1,), (10,)], "key int")), [(1, 7)]
    )
    table.compact()
    assert len(folder_table.parts()) == 1
    assert_same_rows(table.read(), expected_rows)


def test_commit_cost_is_independent_of_history_length(spark, folder_table, monkeypatch):
    original_exists = FileSystem.exists
    lookups = []
    lookup_counts = []
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda fs, path: lookups.append(path) or original_exists(fs, path),
    )
    monkeypatch.delattr(FileSystem, "names")
    for _ in range(9):
        lookups.clear()
        folder_table.append(spark.range(1))
        lookup_counts.append(len(lookups))
    assert len(set(lookup_counts[1:])) == 1
    assert (
        len(
            {
                file.stat().st_size
                for file in Path(folder_table.path).glob("versions/*.json")
            }
        )
        == 1
    )
    assert (
        FolderTable(spark, str(Path(folder_table.path).parent), "target").count() == 9
    )


def test_parts_written_by_current_process_are_deleted_after_two_overwrites(
    spark, folder_table
):
    folder_table.replace(spark.range(1))
    # Simulate the initial load having been written by another process.
    del tables._written_parts[folder_table.path]
    snapshots = [folder_table.read()]
    for row_count in (2, 3, 4, 5):
        folder_table.truncate_reload(spark.range(row_count))
        snapshots.append(folder_table.read())
    assert len(folder_table.unused_folders()) == 2
    assert [snapshot.count() for snapshot in (snapshots[0], *snapshots[-2:])] == [
        1,
        4,
        5,
    ]


def test_release_deletes_only_scratch_tables(spark, folder_table):
    folder_table.replace(spark.range(1))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.glob("*/*"))
    dfs = (
        scratch.materialize(spark.range(1)),
        scratch.checkpoint_with_metrics(spark.range(1), n=F.count("*"))[0],
    )
    assert len(set(checkpoint_dir.glob("*/*")) - initial_paths) == 2
    scratch.release(*dfs, folder_table.read())
    assert (
        set(checkpoint_dir.glob("*/*")) == initial_paths and folder_table.count() == 1
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = scratch.materialize(spark.range(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
