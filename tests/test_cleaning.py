"""Tests for reading, cleaning and splitting sales history, with hand-computed expected values."""

from datetime import datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from kilocast import SalesDataError, SalesHistory, read_history
from kilocast.operators.cleaning import (
    clean_by_workbook,
    fit_cleaning_stats,
    get_rejected_rows,
)
from kilocast.operators.splits import get_period_start, split_at, split_then_clean
from kilocast.plans.cleaning import clean_sales, split_by_date
from kilocast.schema import SALES_COLUMNS, columns_ddl, sales_schema
from kilocast.storage.scratch import literal_table
from tests.support import (
    day,
    create_history_df,
    physical_plan,
    sale,
    override_setting,
    values,
)
from tests.workbook_builder import HEADERS

WEIGHTS = [-5, None, nan, inf, 0, 10, 20, 30, 40, 50, 1000]
CITIES = [1, 1, 1, 1, 1, 1, 2, None, 3, 4, 9]


@pytest.fixture
def faulty(spark):
    sales = [sale(kg=kg, city=city) for kg, city in zip(WEIGHTS, CITIES)]
    return create_history_df(spark, [*sales, sale(on=None, kg=None)])


def test_computes_bounds_after_filtering_and_medians_after_trimming(faulty):
    history = SalesHistory.clean(faulty)
    assert (history.stats.low_kg, history.stats.high_kg) == pytest.approx((0.6, 943))
    cleaned_rows = values(history.rows, "sales_kg", "city")
    assert cleaned_rows == [(10, 1), (20, 2), (30, 2.5), (40, 3), (50, 4)]


def test_rejected_rows_get_first_matching_reason(faulty):
    assert values(
        get_rejected_rows(faulty, fit_cleaning_stats(faulty)),
        "row_id",
        "sales_kg",
        "reason",
    ) == [
        (1, -5, "negative"),
        (2, None, "no_weight"),
        (3, None, "no_weight"),
        (4, None, "no_weight"),
        (5, 0, "below_low"),
        (11, 1000, "above_high"),
        (12, None, "no_date"),
    ]


def test_history_without_valid_rows_returns_empty_results(spark):
    history = SalesHistory.clean(create_history_df(spark, [sale(kg=-1)]))
    stats = history.stats
    assert (stats.input_rows, stats.usable_rows, stats.kept_rows) == (1, 0, 0)
    assert {stats.low_kg, stats.last_date, *stats.medians.values()} == {None}
    assert history.features().count() == history.future(7).count() == 0


def test_all_null_code_column_raises_error(spark):
    with pytest.raises(SalesDataError, match="Cannot fill city"):
        SalesHistory.clean(create_history_df(spark, [sale(city=None)]))


def test_schema_error_lists_all_missing_and_non_numeric_columns(faulty):
    invalid_df = faulty.drop("city").withColumn("product", F.lit("cheese"))
    message = "product must be numeric, not string; city is missing"
    with pytest.raises(SalesDataError, match=message):
        SalesHistory.clean(invalid_df)


def test_read_history_accepts_raw_headers_timestamps_and_missing_ids(spark, tmp_path):
    rows = [
        (datetime(2024, 1, day_no, 13, 30), 1, 2, 3, 4, nan, 6) for day_no in (3, 1, 2)
    ]
    raw_df = literal_table(
        spark, rows, f"t timestamp_ntz, {columns_ddl('double', 'abcde')}, kg int"
    )
    raw_df.toDF(*HEADERS).coalesce(1).write.parquet(str(tmp_path / "raw"))
    assert values(
        read_history(spark, str(tmp_path / "raw")), "row_id", *SALES_COLUMNS
    ) == [
        (row_id, day(day_no), 1, 2, 3, 4, None, 6)
        for row_id, day_no in enumerate((3, 1, 2), 1)
    ]


def test_cleaning_pushes_down_filter_without_shuffle(spark, small_dir):
    with override_setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        plan = physical_plan(clean_sales(spark, small_dir))
    assert "Exchange" not in plan
    assert "LessThanOrEqual(sales_kg," in plan.partition("PushedFilters")[2]


def test_workbooks_are_cleaned_independently(spark):
    workbooks = {
        1: [sale(kg=500)],
        2: [sale(kg=1), sale(kg=2)],
        3: [sale(city=None), sale(city=None)],
        4: [sale(city=1), sale(city=None), sale(city=2), sale(kg=-1, city=9)],
    }
    rows = [
        (workbook_id, row_no, *row)
        for workbook_id, sales in workbooks.items()
        for row_no, row in enumerate(sales, 2)
    ]
    sales_df = literal_table(
        spark, rows, f"workbook_id bigint, sheet_row bigint, {sales_schema()}"
    )
    cleaned_rows = values(
        clean_by_workbook(sales_df), "workbook_id", "sheet_row", "city"
    )
    assert cleaned_rows == [(1, 2, 1), (4, 2, 1), (4, 3, 1.5), (4, 4, 2)]


def test_split_uses_last_calendar_days_as_test_period(spark):
    test_start = get_period_start(day(40), 30)
    train_df, test_df = split_at(
        create_history_df(spark, map(sale, range(1, 41))), test_start
    )
    assert (test_start, train_df.count(), test_df.count()) == (day(11), 10, 30)


def test_train_and_test_sets_are_written_in_date_order(spark, small_dir, outputs):
    split_df = split_by_date(spark, small_dir, output=outputs.folder)
    for split_name in ("train", "test"):
        saved_df = spark.read.parquet(outputs.path(split_name))
        saved_dates = values(
            saved_df, "sale_date", by=["_metadata.file_name", "_metadata.row_index"]
        )
        assert saved_dates == values(
            split_df.filter(F.col("side") == split_name), "sale_date"
        )


def test_null_codes_are_not_imputed_when_training_set_is_empty(spark):
    split_df = split_then_clean(
        create_history_df(spark, [sale(1, 1e6, city=None), sale(2)])
    )
    assert values(split_df, "row_id", "side", "city") == [
        (1, "test", None),
        (2, "test", 1),
    ]
