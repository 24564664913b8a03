"""Tests for error metrics, reports and the error bounds of approximate aggregations."""

from math import sqrt

import numpy as np
import pytest

from kilocast.functions.sales import date_literal
from kilocast.operators.accuracy import (
    compute_baseline_errors,
    compute_forecast_errors,
    join_actuals,
)
from kilocast.operators.estimates import estimate_distinct_counts
from kilocast.operators.features import add_features
from kilocast.operators.reports import (
    find_declining_series,
    get_latest_run,
    compute_planning_totals,
)
from kilocast.plans import estimates
from kilocast.plans.accuracy_sql import MATCHING_CTES
from kilocast.plans.cleaning_sql import IS_USABLE
from kilocast.plans.inputs import issued_forecasts
from kilocast.schema import CODES, ROW_KEY, SERIES
from kilocast.storage.scratch import literal_table
from tests.support import day, create_history_df, run_sql, sale, values


def compute_error_metrics(spark, pairs):
    matched_df = literal_table(spark, pairs, "sales_kg double, prediction double")
    return compute_forecast_errors(matched_df).first()


@pytest.mark.parametrize("nothing", [0.0, None])
def test_null_or_zero_actual_is_excluded_only_from_mape(spark, nothing):
    metrics = compute_error_metrics(spark, [(10.0, 12.0), (nothing, 3.0), (20.0, 15.0)])
    assert (metrics.mae, metrics.rmse, metrics.mape) == pytest.approx(
        (10 / 3, sqrt(38 / 3), 22.5)
    )
    assert metrics.report == "MAE: 3.33, RMSE: 3.56, MAPE: 22.50%"


def test_mape_is_reported_as_dash_when_all_actuals_are_zero(spark):
    assert (
        compute_error_metrics(spark, [(0.0, 1234.0)]).report
        == "MAE: 1234.00, RMSE: 1234.00, MAPE: —"
    )


def test_returns_no_metrics_when_all_actuals_are_null(spark):
    assert compute_error_metrics(spark, [(None, 1.0), (None, 3.0)]) is None


def test_join_actuals_repeats_forecast_for_each_matching_sale(spark):
    forecasts_df = create_history_df(spark, [sale(1), sale(2)]).select(*ROW_KEY)
    sales_df = create_history_df(
        spark, [sale(1, 4), sale(1, 5), sale(1, 6, city=2), sale(3, 7)]
    )
    joined_rows = values(join_actuals(forecasts_df, sales_df), "sale_date", "sales_kg")
    assert joined_rows == [(day(1), 4), (day(1), 5), (day(2), None)]


def test_declining_series_is_flagged_only_below_threshold(spark):
    weekly_kg_by_product = {1: (40, 10), 2: (40, 9.999), 3: (40, None), 4: (None, 5)}
    sales = [
        sale(day_no, kg, product=product)
        for product, weights in weekly_kg_by_product.items()
        for day_no, kg in zip((14, 15), weights)
        if kg
    ]
    declining_df = find_declining_series(
        create_history_df(spark, sales), date_literal(day(21)), 0.5
    )
    assert values(declining_df, "product") == [2, 3]


def test_reports_on_empty_tables(spark, small_dir):
    latest_run_df, _ = get_latest_run(
        issued_forecasts(spark, small_dir).where("prediction > 1e300")
    )
    empty_df = add_features(create_history_df(spark, []))
    assert compute_planning_totals(latest_run_df).count() == 0
    assert (
        values(compute_baseline_errors(empty_df, empty_df), "row_count", "mae")
        == [(0, None)] * 7
    )
    assert values(estimate_distinct_counts(empty_df), "distinct_estimate") == [0] * 8


def assert_near_rank(estimate, samples, quantile, tolerance):
    assert samples.min() <= estimate <= samples.max()
    assert np.sum(samples < estimate) <= (quantile + tolerance) * len(samples) + 1
    assert np.sum(samples <= estimate) >= (quantile - tolerance) * len(samples) - 1


@pytest.fixture(scope="module")
def usable(medium_dir):
    return run_sql(
        medium_dir, f"SELECT * FROM sales_history WHERE {IS_USABLE}"
    ).to_pandas()


def test_estimated_trim_bounds(spark, medium_dir, usable, outputs):
    flagged_df = estimates.approx_trim_outliers(
        spark, medium_dir, output=outputs.folder
    )
    ((low_kg, high_kg),) = flagged_df.select("low_kg", "high_kg").distinct().collect()
    assert_near_rank(low_kg, usable.sales_kg, 0.01, 0.0005)
    assert_near_rank(high_kg, usable.sales_kg, 0.99, 0.0005)
    expected_ids = sorted(usable.row_id[usable.sales_kg.between(low_kg, high_kg)])
    assert flagged_df.count() == len(usable)
    assert values(flagged_df.where("kept"), "row_id") == expected_ids
    assert values(spark.read.parquet(outputs.path("kept")), "row_id") == expected_ids


def test_estimated_percentiles_per_product(spark, medium_dir, usable):
    actual = estimates.approx_quantile_bounds(spark, medium_dir).fillna(-1).collect()
    sales_by_product = usable.fillna({"product": -1}).groupby("product").sales_kg
    assert {
        row.product: row.row_count for row in actual
    } == sales_by_product.size().to_dict()
    for product, _, *percentiles in actual:
        for estimate, quantile in zip(percentiles, (0.01, 0.5, 0.99)):
            assert_near_rank(
                estimate, sales_by_product.get_group(product), quantile, 0.001
            )


def test_estimated_error_percentiles(spark, medium_dir):
    error_columns = (
        "sale_date - issued_on AS lead_day, abs(sales_kg - prediction) AS kg"
    )
    errors_table = run_sql(
        medium_dir, f"WITH {MATCHING_CTES} SELECT {error_columns} FROM settled"
    )
    errors_by_lead_day = errors_table.to_pandas().groupby("lead_day").kg
    actual = estimates.approx_error_quantiles(spark, medium_dir).collect()
    assert {
        row.lead_day: row.row_count for row in actual
    } == errors_by_lead_day.size().to_dict()
    for lead_day, _, *percentiles in actual:
        for estimate, quantile in zip(percentiles, (0.5, 0.9, 0.99)):
            assert_near_rank(
                estimate, errors_by_lead_day.get_group(lead_day), quantile, 0.002
            )


def test_estimated_distinct_counts(spark, medium_dir, usable):
    composite_keys = {"prod_city": SERIES, "combination": CODES, "row_key": ROW_KEY}
    actual = estimates.approx_feature_width(spark, medium_dir).collect()
    assert [row.item for row in actual] == [*CODES, *composite_keys]
    for item, row_count, estimate in actual:
        non_null_keys = usable[list(composite_keys.get(item, [item]))].dropna()
        assert row_count == len(non_null_keys)
        assert estimate == pytest.approx(len(non_null_keys.drop_duplicates()), rel=0.02)
