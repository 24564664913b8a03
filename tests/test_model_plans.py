"""Tests for model training plans. Rows and features are checked against reference SQL, and
predictions against the saved model applied to those independently computed features.
"""

import inspect
import json
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast import BoostingSettings, Outputs, load_model
from kilocast.operators.cleaning import filter_valid_sales
from kilocast.plans import features
from kilocast.plans.catalog import all_plans
from kilocast.plans.cleaning_sql import CLEANING_CTES, FILLED_CODES, IS_USABLE
from kilocast.plans.features_sql import BUILD_FEATURES, FUTURE_GRID, HORIZON_FEATURES
from kilocast.plans.incremental_sql import REBUILT_FEATURES
from kilocast.schema import SALES_COLUMNS
from tests.support import assert_dataframes_equal, run_sql, values

ONE_TREE, THREE_TREES, TEN_TREES = (
    BoostingSettings(num_trees) for num_trees in (1, 3, 10)
)

FEED_ACTUALS = f"""
WITH {CLEANING_CTES}
SELECT DISTINCT feed_id, sale_date, {FILLED_CODES}, sales_kg FROM sales_feed WHERE {IS_USABLE}"""


@dataclass
class PlanRun:
    rows: DataFrame
    outputs: Outputs

    @property
    def model(self):
        return load_model(self.outputs.spark, self.outputs.path("model"))

    def assert_exported(self, name, expected_df):
        for file_format in ("csv", "json"):
            assert_dataframes_equal(
                self.outputs.read_export(name, file_format, expected_df.schema),
                expected_df,
            )


def accepts_parameter(plan, parameter):
    return parameter in inspect.signature(plan).parameters


@pytest.fixture
def sql(spark, small_dir):
    return lambda query, data_dir=small_dir: spark.createDataFrame(
        run_sql(data_dir, query)
    )


@pytest.fixture
def as_data_dir(tmp_path_factory):
    """Return a function that writes a DataFrame as the sales history of a new data directory."""

    def write_history(df):
        data_dir = tmp_path_factory.mktemp("history")
        table = df.select("row_id", *SALES_COLUMNS).toArrow()
        pq.write_table(table, data_dir / "sales_history.parquet")
        return data_dir

    return write_history


def is_in_last_days(df, days):
    start_date = df.agg(F.max("sale_date")).first()[0] - timedelta(days - 1)
    return F.col("sale_date") >= start_date


def assert_matches(actual_df, expected_df):
    assert_dataframes_equal(actual_df, expected_df.select(*actual_df.columns))


def test_all_training_plans_default_to_500_trees():
    training_plans = [
        plan for plan in all_plans().values() if accepts_parameter(plan, "settings")
    ]
    defaults = {
        inspect.signature(plan).parameters["settings"].default
        for plan in training_plans
    }
    assert defaults == {BoostingSettings(trees=500)}
