"""Test Shop, table exports, and the scratch and shared directories."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error

from tests.support import read_all_tables, make_df, collect_sorted_rows
from tillbook.plans import totals
from tillbook.session import SHARED_DIR_CONF_KEY, get_shared_dir
from tillbook.sources.files import scratch_folder
from tillbook.sources.shop import Change, ConcurrentWriteError, Shop, Upsert
from tillbook.sources.tables import EXPORT_FORMATS, read_table


def test_commits_persist_appends_overwrites_and_watermarks(spark, shop_dir):
    store = Shop(spark, shop_dir)
    for n in range(1, 7):
        df = spark.range(n, n + 1)
        store.commit(Change(append={"all": df}, replace={"last": df}, marks={"n": n}))
        assert Shop(spark, shop_dir).version == n

    reopened_store = Shop(spark, shop_dir)
    assert read_all_tables(reopened_store) == {
        "all": [(n,) for n in range(1, 7)],
        "last": [(6,)],
    }
    assert (reopened_store.mark("n"), reopened_store.mark("other")) == (6, 0)


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, shop_dir):
    store = Shop(spark, shop_dir)
    store.commit(Change(append={"numbers": spark.range(2)}))
    snapshot_df = store.table("numbers")
    store.commit(Change(replace={"numbers": snapshot_df.where("id > 5")}))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(store.table("numbers")),
    ) == ([(0,), (1,)], [])


def test_failed_commit_leaves_all_tables_unchanged(spark, shop_dir):
    store = Shop(spark, shop_dir)
    store.commit(Change(append={"good": spark.range(1)}))
    failing_df = spark.range(1).select(
        raise_error("broken by the test").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="broken by the test"):
        store.commit(Change(append={"good": spark.range(5), "bad": failing_df}))
    assert (
        read_all_tables(store)
        == read_all_tables(Shop(spark, shop_dir))
        == {"good": [(0,)]}
    )


def test_stale_writer_raises_concurrent_write_error(spark, shop_dir):
    first_writer = Shop(spark, shop_dir)
    second_writer = Shop(spark, shop_dir)
    first_writer.commit(Change(append={"numbers": spark.range(1)}))
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit(Change(append={"numbers": spark.range(9)}))
    assert read_all_tables(Shop(spark, shop_dir)) == {"numbers": [(0,)]}


def test_commit_is_thread_safe(spark, shop_dir):
    store = Shop(spark, shop_dir)
    changes = [Change(append={"numbers": spark.range(n, n + 1)}) for n in range(4)]
    with ThreadPoolExecutor() as pool:
        list(pool.map(store.commit, changes))
    assert read_all_tables(Shop(spark, shop_dir)) == {
        "numbers": [(0,), (1,), (2,), (3,)]
    }


def test_start_over_drops_tables_and_watermarks(spark, shop_dir):
    store = Shop(spark, shop_dir)
    store.commit(
        Change(append={"old": spark.range(1), "both": spark.range(1)}, marks={"n": 1})
    )
    store.start_over(Change(append={"both": spark.range(7, 8)}))
    assert (read_all_tables(store), store.mark("n"), store.generation) == (
        {"both": [(7,)]},
        0,
        1,
    )


@pytest.mark.parametrize(
    ("partition_by", "folders"), [({}, 1), ({"numbers": "odd"}, 2)]
)
def test_compaction_preserves_rows_and_marks_old_folders_unused(
    spark, shop_dir, partition_by, folders
):
    store = Shop(spark, shop_dir)
    numbers_df = spark.range(4).withColumn("odd", col("id") % 2)
    for _ in range(3):
        store.commit(Change(append={"numbers": numbers_df}, partition_by=partition_by))
    original_paths = store.paths("numbers")
    assert store.unused_folders() == []

    store.compact("numbers")
    assert collect_sorted_rows(store.table("numbers")) == sorted(
        collect_sorted_rows(numbers_df) * 3
    )
    assert len(store.paths("numbers")) == folders and store.unused_folders() == sorted(
        original_paths
    )


def test_auto_compaction_caps_folder_count_and_skips_large_folder(
    spark, shop_dir, monkeypatch
):
    monkeypatch.setattr("tillbook.sources.shop.MAX_FOLDERS", 4)
    store = Shop(spark, shop_dir)
    store.commit(Change(append={"numbers": spark.range(50_000)}))
    [large_path] = store.paths("numbers")
    store.commit(Change(append={"numbers": spark.range(0)}))
    assert store.paths("numbers") == [large_path]
    for n in range(50_000, 50_012):
        store.commit(Change(append={"numbers": spark.range(n, n + 1)}))
        assert len(store.paths("numbers")) <= 4 and large_path in store.paths("numbers")
    assert read_all_tables(store)["numbers"] == list(zip(range(50_012)))


@pytest.mark.parametrize(("size", "is_rewritten"), [(20_000, False), (3, True)])
def test_upserts_merge_on_read_until_comparable_to_base_table_size(
    spark, shop_dir, monkeypatch, size, is_rewritten
):
    monkeypatch.setattr("tillbook.sources.shop.MAX_FOLDERS", 2)
    store = Shop(spark, shop_dir)
    view = f"updated_{size}.balances"
    balances_df = spark.range(size).withColumn("balance", lit(0))
    store.commit(
        Change(
            append={"balances": balances_df}, views={view: "SELECT * FROM $balances"}
        )
    )
    original_paths = store.paths("balances")
    expected_balances = dict.fromkeys(range(size), 0)
    for key, balance in [
        (1, 5),
        (2, None),
        (-1, 7),
        (1, 6),
        (-1, None),
        (2, 8),
        (0, None),
    ]:
        updates_df = make_df(
            spark,
            "id long, balance int, removed boolean",
            [(key, balance, not balance)],
        )
        store.commit(Change(update={"balances": Upsert(updates_df)}), rewrite=False)
        expected_balances[key] = balance
        assert len(store.updates("balances")) <= 2
    assert (store.paths("balances") != original_paths) == is_rewritten

    expected_rows = sorted(
        row for row in expected_balances.items() if row[1] is not None
    )
    assert collect_sorted_rows(Shop(spark, shop_dir).table("balances")) == expected_rows
    assert collect_sorted_rows(spark.table(view)) == expected_rows
    store.compact("balances")
    assert (
        not store.updates("balances")
        and read_all_tables(store)["balances"] == expected_rows
    )


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
def test_export_round_trip_preserves_rows(spark, odd_dir, tmp_path, file_format):
    for table, job in [
        ("customers", totals.list_customers),
        ("products", totals.list_products),
    ]:
        exported_df = job(spark, odd_dir, str(tmp_path / table), file_format)
        assert collect_sorted_rows(exported_df) == collect_sorted_rows(
            read_table(spark, odd_dir, table), *exported_df.columns
        )
        assert all(str(tmp_path) in file for file in exported_df.inputFiles())


def test_export_does_not_overwrite_existing_path(spark, odd_dir, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException):
        totals.list_customers(spark, odd_dir, str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_scratch_folder_cleans_up_only_its_own_path(spark):
    with scratch_folder(spark) as outer_dir:
        spark.range(1).write.parquet(outer_dir)
        with scratch_folder(spark) as inner_dir:
            spark.range(1).write.parquet(inner_dir)
        assert not Path(inner_dir.removeprefix("file:")).exists()
        assert spark.read.parquet(outer_dir).count() == 1


def make_mock_session(master: str, shared_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.side_effect = {SHARED_DIR_CONF_KEY: shared_dir}.get
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_dir_is_read_from_session_conf():
    session = make_mock_session("yarn", "hdfs:///shared/")
    assert get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(get_shared_dir(make_mock_session("local[2]", None))).parent == tmp_path
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF_KEY):
        get_shared_dir(make_mock_session("yarn", None))
