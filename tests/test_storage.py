"""Tests for scratch tables and merged tables on shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerloom.journal import Journal
from ledgerloom.scratch import Scratch, get_scratch_root, get_shared_folder
from ledgerloom.sinks.merged_table import MergedTable
from ledgerloom.storage import Storage
from ledgerloom.stored_table import StoredTable
from tests.support.compare import collect_sorted, get_file_mtimes


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "foreign").write_text("kept")
    with Scratch(session, "test") as scratch:
        df, count = scratch.keep_measured(session.range(5), F.count("*"))
        assert (count, df.count()) == (5, 5)
        assert Path(get_scratch_root(session)).parent == tmp_path
        assert len(get_file_mtimes(str(tmp_path))) > 1
    assert list(get_file_mtimes(str(tmp_path))) == ["foreign"]


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_storage_does_not_delete_or_overwrite_unmanaged_files(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    for name in "ab":
        (tmp_path / name).write_text(name)
    storage.discard(str(tmp_path / "a"))
    with pytest.raises(FileExistsError):
        storage.move(str(tmp_path / "a"), str(tmp_path / "b"))
    assert [storage.read_text(str(tmp_path / name)) for name in "ab"] == ["a", "b"]


def test_has_files_ignores_hidden_files(spark, tmp_path):
    folder = tmp_path / "odd [name]"
    storage = Storage(spark, str(folder))
    assert not storage.has_files(str(folder))
    storage.create(str(folder / "_SUCCESS"))
    assert not storage.has_files(str(folder))
    storage.create(str(folder / "empty.json"))
    assert storage.has_files(str(folder))


def open_sums_table(spark, path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return MergedTable(spark, str(path), "id bigint, n bigint", "id", sum_by_id)


def make_ones_df(spark, num_rows):
    return spark.range(num_rows).selectExpr("id", "1L AS n")


def test_merge_is_idempotent_across_restarts(spark, tmp_path):
    table = open_sums_table(spark, tmp_path)
    assert table.read().isEmpty()
    assert table.merge("july_1", make_ones_df(spark, 1)) and table.merge(
        "july_2", make_ones_df(spark, 2)
    )
    reopened = open_sums_table(spark, tmp_path)
    assert reopened.batches == {"july_1", "july_2"}
    assert not reopened.merge("july_1", make_ones_df(spark, 1))
    assert collect_sorted(reopened.read()) == [(0, 2), (1, 1)]


def test_crash_before_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    open_sums_table(spark, tmp_path).merge("first", make_ones_df(spark, 1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Storage, "move", lambda *_: 1 / 0)
        open_sums_table(spark, tmp_path).merge("second", make_ones_df(spark, 1))
    reopened = open_sums_table(spark, tmp_path)
    assert collect_sorted(reopened.read()) == [(0, 1)]
    assert reopened.merge("second", make_ones_df(spark, 1))
    assert collect_sorted(reopened.read()) == [(0, 2)]


def test_merge_rewrites_only_affected_buckets_and_leaves_no_stale_files(
    spark, tmp_path
):
    open_sums_table(spark, tmp_path).merge(0, make_ones_df(spark, 1000))
    live_folder = open_sums_table(spark, tmp_path).stored.live_folder
    mtimes_before = get_file_mtimes(live_folder)
    for batch_id in (1, 2):
        open_sums_table(spark, tmp_path).merge(batch_id, make_ones_df(spark, 1))
        parquet_df = spark.read.parquet(live_folder).select("id", "n")
        assert collect_sorted(parquet_df) == [
            (0, 1 + batch_id),
            *((n, 1) for n in range(1, 1000)),
        ]
    assert len(mtimes_before.items() - get_file_mtimes(live_folder).items()) == 1
    assert len(list(tmp_path.rglob("*.parquet"))) == len(mtimes_before) > 1


def test_retry_recovers_from_crash_after_commit(spark, tmp_path, monkeypatch):
    open_sums_table(spark, tmp_path).merge(0, make_ones_df(spark, 1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "_copy_partitions", lambda *_: 1 / 0)
        open_sums_table(spark, tmp_path).merge(1, make_ones_df(spark, 1))
    reopened = open_sums_table(spark, tmp_path)
    assert not reopened.merge(1, make_ones_df(spark, 1))
    assert collect_sorted(reopened.read()) == [(0, 2)]


def test_journal_loads_latest_commit_and_rejects_stale_writer(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    stale_journal = Journal(storage, str(tmp_path))
    for version in range(1, 12):
        Journal(storage, str(tmp_path)).commit(turn=version)
        assert Journal(storage, str(tmp_path)).state == {"turn": version}
    with pytest.raises(FileExistsError):
        stale_journal.commit(turn=0)


def test_interrupted_update_recovers_without_missing_or_stale_partitions(
    spark, tmp_path, monkeypatch
):
    def make_df(*bounds):
        return spark.range(*bounds).selectExpr(f"{bounds[0]}L AS value", "id AS part")

    table = StoredTable(spark, str(tmp_path))
    table.replace(make_df(0, 3), ["part"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "_copy_partitions", lambda *_: 1 / 0)
        table.update(make_df(2, 4), cleared=[f"part={part}" for part in (1, 2, 3)])
    StoredTable(spark, str(tmp_path)).finish()
    assert collect_sorted(table.read(), "part", "value") == [(0, 0), (2, 2), (3, 2)]
