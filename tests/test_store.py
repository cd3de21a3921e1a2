from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from partkin.sources import scratch
from partkin.sources import store as store_module
from partkin.sources.store import SnapshotStore
from tests.support import assert_same_rows


def make_append_callback(df):
    def append_rows(load):
        load.append("numbers", df)

    return append_rows


def test_committed_load_is_not_reapplied(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    for name in ("a", "b", "a"):
        store.apply(name, make_append_callback(spark.range(2)))
    assert store.load_names() == ["a", "b"]
    assert store.read("numbers").count() == 4


def test_interrupted_load_leaves_store_unchanged_and_can_be_retried(spark, tmp_path):
    def fail_before_commit(load):
        load.replace("numbers", spark.range(100))
        load.notes["touched"] = True
        raise InterruptedError

    store = SnapshotStore(spark, str(tmp_path))
    store.apply("first", make_append_callback(spark.range(1)))
    with pytest.raises(InterruptedError):
        store.apply("second", fail_before_commit)
    assert store.snapshot().notes == {}
    assert_same_rows(store.read("numbers"), [(0,)])
    store.apply("second", make_append_callback(spark.range(5, 6)))
    assert_same_rows(store.read("numbers"), [(0,), (5,)])


def test_compaction_reports_superseded_folders_without_deleting_them(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 2)
    store = SnapshotStore(spark, str(tmp_path))
    for name in "abc":
        store.apply(
            name, lambda load: load.merge("numbers", spark.range(2), DataFrame.distinct)
        )
    assert_same_rows(store.read("numbers"), [(0,), (1,)])
    superseded = store.superseded_folders()
    assert superseded == [
        f"{tmp_path}/00000001-a/numbers",
        f"{tmp_path}/00000002-b/numbers",
    ]
    assert all(Path(folder).exists() for folder in superseded)


def test_append_compaction_bounds_folder_count_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 4)
    store = SnapshotStore(spark, str(tmp_path))
    for i in range(50):
        store.apply(
            str(i), make_append_callback(spark.range(i, i + 1, numPartitions=1))
        )
        assert len(store.snapshot().tables["numbers"]["folders"]) <= 8
    assert_same_rows(store.read("numbers"), [(i,) for i in range(50)])


def test_rejects_unknown_tables_and_unsafe_load_names(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    with pytest.raises(ValueError):
        store.apply("../elsewhere", make_append_callback(spark.range(1)))


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_tables(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    unscoped_dir = get_table_dir(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        scoped_dir = get_table_dir(scratch.materialize(spark.range(1)))
        assert scoped_dir.is_relative_to(urlparse(checkpoint_dir).path)
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_only_materialized_tables_can_be_dropped(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/mine")
    with pytest.raises(KeyError):
        scratch.drop_materialized(spark.read.parquet(f"{tmp_path}/mine"))
    assert (tmp_path / "mine").exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=fake_context), "work"
        )
