"""Tests that incremental loads are idempotent and independent of input order and batching."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kilocast import SalesHistory
from kilocast.jobs.incremental import (
    CurrentForecast,
    CurrentWorkbooks,
    FeatureTable,
    SalesLedger,
)
from kilocast.plans import incremental_sql, inputs
from kilocast.plans.incremental import replace_reuploaded_workbooks
from kilocast.sources.tables import read_table
from kilocast.storage.scratch import literal_table
from kilocast.storage.tables import PartitionedTable
from tests.support import (
    SimulatedJobFailure,
    assert_dataframes_equal,
    get_parquet_mtimes,
    create_history_df,
    run_sql,
    sale,
    stop,
    values,
)
from tests.workbook_builder import HEADERS, build_simple_workbook, build_workbook


def test_overlapping_batches_are_merged_without_duplicates(spark, awkward_dir, outputs):
    history_df = read_table(spark, awkward_dir, "sales_history")
    feed_df = read_table(spark, awkward_dir, "sales_feed")
    ledger = SalesLedger(outputs)
    ledger.load_history(history_df.filter("row_id < 500"))
    ledger.merge(feed_df.filter("feed_id > 100"))
    ledger.load_history(history_df)
    ledger.merge(feed_df.filter("feed_id < 300"))
    assert_dataframes_equal(
        ledger.sales.read(), run_sql(awkward_dir, incremental_sql.MERGE_SALES_FEED)
    )
    null_date_counts = [
        df.filter("sale_date IS NULL").distinct().count()
        for df in (history_df, feed_df)
    ]
    assert ledger.dateless.read().count() == sum(null_date_counts)


def test_upsert_does_not_overwrite_newer_run_with_older_run(
    spark, awkward_dir, outputs
):
    runs_df = inputs.issued_forecasts(spark, awkward_dir)
    current_forecast = CurrentForecast(outputs)
    for horizon_days in (7, 30, 30):
        current_forecast.apply(runs_df.filter(F.col("horizon_days") == horizon_days))
    expected = run_sql(awkward_dir, incremental_sql.UPSERT_CURRENT_FORECAST)
    assert_dataframes_equal(current_forecast.table.read(), expected)


def test_incremental_feature_refresh_matches_full_rebuild(spark, awkward_dir, outputs):
    history = inputs.read_cleaned_history(spark, awkward_dir)
    features = FeatureTable(outputs)
    feed_df = read_table(spark, awkward_dir, "sales_feed")
    features.load_history(history)
    features.refresh(feed_df.filter("feed_id > 200"), history.stats)
    features.refresh(feed_df, history.stats)
    features.load_history(history)
    assert features.refresh(feed_df, history.stats).count() == 0
    assert_dataframes_equal(
        features.table.read(), run_sql(awkward_dir, incremental_sql.REBUILT_FEATURES)
    )


def test_refresh_reads_old_partitions_only_when_needed_for_lags(spark, outputs):
    daily_sales = [sale(day_no, kg=day_no % 5) for day_no in range(1, 700)]
    inactive_product_sales = [
        sale(day_no, kg=4, product=2) for day_no in range(300, 320)
    ]
    history = SalesHistory.clean(
        create_history_df(spark, daily_sales + inactive_product_sales)
    )
    features = FeatureTable(outputs)
    features.load_history(history)
    mtimes_before = get_parquet_mtimes(features.table.path)
    for path, _ in get_parquet_mtimes(f"{features.table.path}/sale_month=2024-01-01"):
        path.write_bytes(b"made up for the test: reading this month fails")

    feed_df = create_history_df(
        spark, [sale(700, product=product) for product in (1, 2, 3)]
    )
    changes_df = features.refresh(
        feed_df.withColumnRenamed("row_id", "feed_id"), history.stats
    )
    assert values(changes_df, "product", "lag_1", "lag_14") == [
        (1, 4, 1),
        (2, 4, 4),
        (3, 0, 0),
    ]
    rewritten_partitions = {
        path.parent.name
        for path, _ in mtimes_before - get_parquet_mtimes(features.table.path)
    }
    assert rewritten_partitions - {"sale_month=2024-01-01"} == {"sale_month=2025-11-01"}


def create_uploads_df(spark, versions):
    """Create an uploads DataFrame from a mapping of workbook ID to (path, upload day, content)."""
    return literal_table(
        spark,
        [
            (workbook_id, path, datetime(2024, 1, day_no), content)
            for workbook_id, (path, day_no, content) in versions.items()
        ],
        "workbook_id bigint, file_path string, uploaded_at timestamp_ntz, content binary",
    )


def test_keeps_only_latest_accepted_upload_per_path(spark, outputs):
    workbook_without_dates = build_workbook([HEADERS, ["Итого", 1, 1, 1, 1, 1, 9]])
    versions = {
        1: ("shorter.xlsx", 1, build_simple_workbook(1, 2, 3)),
        2: ("shorter.xlsx", 2, build_simple_workbook(4)),
        3: ("shorter.xlsx", 3, b"made up: not a workbook"),
        4: ("tied.xlsx", 1, build_simple_workbook(5)),
        5: ("tied.xlsx", 1, build_simple_workbook(6)),
        6: ("emptied.xlsx", 2, workbook_without_dates),
        7: ("emptied.xlsx", 1, build_simple_workbook(7)),
    }
    uploads_df = create_uploads_df(spark, versions)
    workbooks = CurrentWorkbooks(outputs, buckets=2)
    for ids, expected_kg in [
        ((1, 5, 7), [1, 2, 3, 6, 7]),
        ((2, 3, 4, 6), [4, 6]),
        ((2, 3, 7), [4, 6]),
    ]:
        workbooks.apply(uploads_df.filter(F.col("workbook_id").isin(*ids)))
        assert values(workbooks.read(), "sales_kg") == expected_kg
    assert values(workbooks.rejected.read(), "workbook_id", "reason") == [
        (3, "unreadable")
    ]
    workbooks.compact()
    assert values(workbooks.read(), "sales_kg") == [4, 6]
    assert values(spark.read.parquet(outputs.path("workbook_rows")), "sales_kg") == [
        4,
        6,
    ]


def test_upload_is_append_only_and_applied_once_on_retry(spark, outputs, monkeypatch):
    workbooks = CurrentWorkbooks(outputs)
    workbooks.apply(
        create_uploads_df(
            spark, {n: (f"{n}.xlsx", 1, build_simple_workbook(n)) for n in range(20)}
        )
    )
    mtimes_before = get_parquet_mtimes(outputs.folder)
    reupload_df = create_uploads_df(
        spark, {50: ("0.xlsx", 2, build_simple_workbook(50))}
    )
    original_append = PartitionedTable.append

    def fail_on_versions_append(table, rows):
        (stop if table.path.endswith("versions") else original_append)(table, rows)

    with monkeypatch.context() as patched, pytest.raises(SimulatedJobFailure):
        patched.setattr(PartitionedTable, "append", fail_on_versions_append)
        workbooks.apply(reupload_df)
    assert values(workbooks.read(), "sales_kg") == [*range(20)]
    workbooks.apply(reupload_df)
    assert values(workbooks.read(), "sales_kg") == [*range(1, 20), 50]
    assert mtimes_before < get_parquet_mtimes(outputs.folder)
    assert spark.read.parquet(outputs.path("workbook_rows")).count() == 20 + 2
