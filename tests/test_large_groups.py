"""Tests that skew handling balances partitions without changing results."""

import random
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kilocast import read_history
from kilocast.limits import MEMORY_ROWS, SLICE_ROWS
from kilocast.operators.ordered import add_lookback_columns, add_running_total
from kilocast.operators.percentiles import exact_percentiles
from kilocast.operators.skew import (
    null_safe_join,
    join_lookup_table,
    salted_join,
    repartition_for_compute,
    get_shuffle_partitions,
)
from kilocast.storage.scratch import literal_table, materialize
from tests.support import (
    assert_dataframes_equal,
    create_history_df,
    physical_plan,
    sale,
    override_setting,
    values,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")

RNG = random.Random(3)
GROUPS = (
    [1] * 1200 + [None] * 500 + [2, 3, 3] + [RNG.randint(10, 60) for _ in range(600)]
)
ROWS = [
    (
        group,
        RNG.choice([5, 5, 5, RNG.randint(1, 9)]),
        row_id,
        RNG.choice([7.0, RNG.gauss(0, 1e3)]),
    )
    for row_id, group in enumerate(GROUPS)
]


@pytest.fixture
def rows(spark):
    return literal_table(spark, ROWS, "grp int, step int, id bigint, amount double")


def test_lookback_across_slices_matches_plain_window(rows):
    def build_columns(window):
        frame = window.rowsBetween(-40, 0)
        return {
            "far": F.lag("amount", 40).over(window),
            "sum": F.sum("amount").over(frame),
        }

    expected_df = rows.withColumns(
        build_columns(Window.partitionBy("grp").orderBy("step", "id"))
    )
    assert_dataframes_equal(
        add_lookback_columns(rows, ["grp"], ["step", "id"], 40, build_columns),
        expected_df,
    )


@pytest.mark.parametrize("slice_rows", [40, 300])
def test_lookback_scans_input_once(spark, rows, slice_rows):
    def build_columns(window):
        return {
            f"back_{offset}": F.lag("id", offset).over(window) for offset in (1, 14)
        }

    with override_setting(spark, SLICE_ROWS.key, slice_rows):
        lagged_df = add_lookback_columns(
            materialize(rows), ["grp"], ["step", "id"], 14, build_columns
        )
    assert "_slice" in physical_plan(lagged_df)
    assert physical_plan(lagged_df).count("FileScan") == 1
    assert_dataframes_equal(
        lagged_df,
        rows.withColumns(
            build_columns(Window.partitionBy("grp").orderBy("step", "id"))
        ),
    )


def test_hot_key_is_split_into_small_window_partitions(rows):
    def build_size_column(window):
        unbounded_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {"size": F.count("*").over(unbounded_frame)}

    partition_sizes_df = add_lookback_columns(
        rows, ["grp"], ["step", "id"], 14, build_size_column
    )
    assert max(values(partition_sizes_df, "size")) < len(ROWS) / 16


@pytest.mark.parametrize("assumed_rows", [None, 50, 10**9])
def test_running_totals_are_exact_regardless_of_row_count_hint(rows, assumed_rows):
    totals_df = add_running_total(
        rows,
        ["grp"],
        ["step", "id"],
        F.col("step"),
        so_far="a",
        total="b",
        row_count=assumed_rows,
    )
    expected = []
    for group in set(GROUPS):
        steps, ids = zip(*sorted(row[1:3] for row in ROWS if row[0] == group))
        expected += [
            (row_id, running_total, sum(steps))
            for row_id, running_total in zip(ids, accumulate(steps))
        ]
    assert values(totals_df, "id", "a", "b") == sorted(expected)


@pytest.mark.parametrize("memory_rows", [10, 1_000, 10_000])
def test_exact_percentiles_match_numpy_for_every_strategy(spark, rows, memory_rows):
    quantiles = {"least": 0.0, "low": 0.01, "middle": 0.5, "high": 0.99, "most": 1.0}
    with override_setting(spark, MEMORY_ROWS.key, memory_rows):
        actual = exact_percentiles(rows, ["grp"], F.col("amount"), quantiles).collect()
    assert sorted(str(row.grp) for row in actual) == sorted(map(str, set(GROUPS)))
    for group, count, *percentiles in actual:
        amounts = [row[3] for row in ROWS if row[0] == group]
        assert count == len(amounts)
        assert percentiles == pytest.approx(
            np.quantile(amounts, [*quantiles.values()]), rel=1e-12
        )


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    labels = [(1, "a"), (1, "b"), (None, "c"), (3, "d"), (999, "e")]
    lookup_df = literal_table(spark, labels, "grp int, label string")
    assert_dataframes_equal(
        salted_join(rows, lookup_df, ["grp"], how),
        null_safe_join(rows, lookup_df, ["grp"], how),
    )


def test_salted_right_join_on_duplicates_adds_no_spurious_unmatched_rows(spark):
    duplicates_df = literal_table(spark, [(1, 0.5)] * 500, "grp int, amount double")
    lookup_df = literal_table(spark, [(1,), (2,)], "grp int")
    joined_df = salted_join(duplicates_df, lookup_df, ["grp"], "right")
    assert values(joined_df, "grp", "amount") == [(1, 0.5)] * 500 + [(2, None)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_inaccurate_key_counts_do_not_change_join_result(spark, rows, how):
    lookup_df = literal_table(
        spark, [(1, 2), (3, 900), (999, 900), (12, 1)], "grp int, row_count int"
    )
    joined_df = join_lookup_table(rows, lookup_df, ["grp"], how, key_counts=lookup_df)
    assert_dataframes_equal(joined_df, null_safe_join(rows, lookup_df, ["grp"], how))


@pytest.mark.parametrize("is_counted", [False, True])
def test_salted_join_distributes_hot_key_across_partitions(spark, rows, is_counted):
    lookup_df = literal_table(spark, [(1, 1200)], "grp int, row_count int")
    with override_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        joined_df = salted_join(
            rows, lookup_df, ["grp"], "inner", lookup_df if is_counted else None
        )
        partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
        assert max(values(partition_sizes_df, "count")) < 1200 / 2


def test_repartition_for_compute_is_not_coalesced(spark, rows):
    repartitioned_df = repartition_for_compute(rows.dropDuplicates(["id"]), "id")
    assert repartitioned_df.select(
        F.spark_partition_id()
    ).distinct().count() == get_shuffle_partitions(spark)


def test_lookup_table_is_broadcast_only_within_size_limit(spark, rows):
    small_df, large_df = (
        literal_table(spark, zip(range(size)), "grp int") for size in (3, 4)
    )
    assert "SortMergeJoin" not in physical_plan(
        join_lookup_table(rows, small_df, ["grp"], "inner")
    )
    assert "SortMergeJoin" in physical_plan(
        join_lookup_table(rows, large_df, ["grp"], "inner")
    )


def test_missing_row_ids_are_assigned_in_file_order(spark, tmp_path):
    table = (
        create_history_df(spark, [sale(kg=n) for n in range(1, 601)])
        .drop("row_id")
        .toArrow()
    )
    for part in range(3):
        pq.write_table(table.slice(200 * part, 200), tmp_path / f"part-{part}.parquet")
    actual = values(read_history(spark, str(tmp_path)), "row_id", "sales_kg")
    assert actual == [(n, n) for n in range(1, 601)]
