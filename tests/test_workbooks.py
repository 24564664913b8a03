"""Tests for workbook parsing and validation. The corrupt files are synthetic."""

from pathlib import Path

import pytest

from kilocast.jobs.ingest import ingest_workbooks
from kilocast.operators.skew import get_shuffle_partitions
from kilocast.sources.folders import read_files, extract_archive
from kilocast.storage.scratch import literal_table
from tests.support import day, override_setting, values
from tests.workbook_builder import (
    NEW_YEAR_SERIAL,
    build_simple_workbook,
    build_workbook,
)

RAW_ROW = [NEW_YEAR_SERIAL, 1, 11, 3, 2, 4, 12.5]
TYPED_ROW = (day(1), 1, 11, 3, 2, 4, 12.5)


def with_cell(col_index, value):
    return [*RAW_ROW[:col_index], value, *RAW_ROW[col_index + 1 :]]


def test_ingestion_reads_subfolders_and_rejects_empty_files(spark, tmp_path, outputs):
    branch_dir = tmp_path / "inbox" / "филиал 1+2"
    branch_dir.mkdir(parents=True)
    (branch_dir / "история 100%.XLSX").write_bytes(build_simple_workbook(1, 2))
    (branch_dir / "id-42.xlsx").write_bytes(build_simple_workbook(3))
    (branch_dir / "пусто.xlsx").write_bytes(b"")
    (branch_dir / "notes.txt").write_text("not a workbook")
    sales = values(
        ingest_workbooks(str(branch_dir.parent), outputs), "sales_kg", "workbook_id"
    )
    assert [kg for kg, _ in sales] == [1, 2, 3]
    assert sales[0][1] == sales[1][1] != sales[2][1] == 42
    rejected_df = spark.read.parquet(outputs.path("rejected_workbooks"))
    assert values(rejected_df, "file_path", "reason") == [
        (f"file:{branch_dir}/пусто.xlsx", "unreadable")
    ]


def test_keeps_first_valid_workbook_for_duplicate_id(spark, tmp_path, outputs):
    duplicate_files = {
        "a": b"made up: not a workbook",
        "b": build_simple_workbook(1),
        "c": build_simple_workbook(2),
    }
    for name, content in {**duplicate_files, "d": b"", "_hidden": b""}.items():
        (tmp_path / "inbox" / name).mkdir(parents=True)
        (tmp_path / "inbox" / name / "id-1.xlsx").write_bytes(content)
    assert values(ingest_workbooks(str(tmp_path / "inbox"), outputs), "sales_kg") == [1]
    rejected_df = spark.read.parquet(outputs.path("rejected_workbooks"))
    assert values(rejected_df, "file_path", "reason") == [
        (f"file:{tmp_path}/inbox/{name}/id-1.xlsx", "repeated_id") for name in "acd"
    ]


def test_extracted_files_are_sharded_into_subfolders_and_round_trip(spark):
    rows = [(n, b"made up" * (n % 3)) for n in range(-20, 180)]
    extracted_dir = extract_archive(
        literal_table(spark, rows, "id bigint, content binary"), "id", "xlsx"
    )
    entries = list(Path(extracted_dir.removeprefix("file:")).iterdir())
    assert all(entry.is_dir() for entry in entries)
    assert max(len(list(entry.iterdir())) for entry in entries) < len(rows) / 4
    file_rows = read_files(spark, extracted_dir, "xlsx").collect()
    assert sorted((row.file_id, bytes(row.content)) for row in file_rows) == rows


def test_partition_count_is_bounded_for_folder_with_many_files(spark, tmp_path):
    file_ids = [*range(5 * get_shuffle_partitions(spark))]
    for file_id in file_ids:
        (tmp_path / f"id-{file_id}.xlsx").write_bytes(build_simple_workbook(1))
    with override_setting(spark, "spark.sql.files.maxPartitionBytes", "4m"):
        files_df = read_files(spark, str(tmp_path), "xlsx")
        assert files_df.rdd.getNumPartitions() <= 2 * get_shuffle_partitions(spark)
        assert values(files_df, "file_id") == file_ids
