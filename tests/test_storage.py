"""Tests for scratch storage and table recovery after interrupted updates."""

import shutil
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from kilocast.storage import files, scratch
from kilocast.storage.tables import PartitionedTable, partition_by_period
from tests.support import (
    HISTORY_SCHEMA,
    SimulatedJobFailure,
    create_history_df,
    sale,
    override_setting,
    stop,
    values,
)


def create_stub_session(master, conf):
    return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))


def test_shared_folder_must_be_configured_on_cluster():
    conf = {scratch.SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    assert (
        scratch.get_shared_folder(create_stub_session("yarn", conf)) == "hdfs:///shared"
    )
    assert (
        scratch.get_shared_folder(create_stub_session("local[2]", conf))
        == "hdfs:///shared"
    )
    assert scratch.get_shared_folder(create_stub_session("local[2]", {})).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(create_stub_session("yarn", {}))


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = scratch.new_folder(spark, "outer")
    with scratch.scope(spark):
        inner_dir = scratch.new_folder(spark, "inner")
        assert files.exists(spark, inner_dir)
    assert (files.exists(spark, outer_dir), files.exists(spark, inner_dir)) == (
        True,
        False,
    )


@pytest.fixture
def table(spark, outputs):
    """Return a table partitioned by month, with rows 1 and 2 in January and row 3 in February."""
    sales_table = outputs.table("sales", HISTORY_SCHEMA, partition_by_period("month"))
    sales_table.load_once(
        lambda: create_history_df(spark, [sale(1, 1), sale(2, 2), sale(40, 3)])
    )
    return sales_table


def test_upsert_does_not_rewrite_unaffected_partitions(spark, table):
    february_partition = Path(table.path) / "sale_month=2024-02-01"
    files_before = sorted(february_partition.iterdir())
    table.upsert(create_history_df(spark, [sale(1, 9)]), ["row_id"])
    table.load_once(stop)
    assert values(table.read(), "sales_kg") == [2, 3, 9]
    assert sorted(february_partition.iterdir()) == files_before


def test_recovers_partition_lost_during_overwrite(spark, table, monkeypatch):
    def delete_partition_and_fail(*_):
        shutil.rmtree(Path(table.path) / "sale_month=2024-01-01")
        stop()

    with monkeypatch.context() as patched, pytest.raises(SimulatedJobFailure):
        patched.setattr(PartitionedTable, "_write", delete_partition_and_fail)
        table.upsert(create_history_df(spark, [sale(1, 9)]), ["row_id"])
    assert values(table.read_for_update(), "sales_kg") == [2, 3, 9]
    table.upsert(create_history_df(spark, [sale(1, 8)]), ["row_id"])
    assert values(table.read(), "sales_kg") == [2, 3, 8]


def test_upsert_interrupted_during_staging_leaves_table_unchanged(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(SimulatedJobFailure):
        patched.setattr(files, "create_document", stop)
        table.upsert(create_history_df(spark, [sale(1, 9)]), ["row_id"])
    assert values(table.read_for_update(), "sales_kg") == [1, 2, 3]


def test_insert_does_not_commit_stale_task_output_from_failed_job(spark, table):
    sales_df = create_history_df(
        spark, [sale(1, 1), sale(2, 2), sale(40, 3), sale(3, 4)]
    )
    stale_task_dir = Path(table.path, "_temporary", "0", "task_1_0001_m_000000")
    sales_df.filter("row_id = 4").write.parquet(
        str(stale_task_dir / "sale_month=2024-01-01")
    )
    table.insert_missing(sales_df, ["row_id"])
    assert values(table.read(), "row_id") == [1, 2, 3, 4]


def test_overlapping_overrides_restore_original_setting(spark):
    first, second = (
        override_setting(spark, "spark.kilocast.example", value) for value in "ab"
    )
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("spark.kilocast.example") == "b"
    assert spark.conf.get("spark.kilocast.example", None) is None
