"""Tests for tree training on synthetic high-cardinality features."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from kilocast import BoostingSettings
from kilocast.functions.lags import LAG_FEATURES
from kilocast.limits import BROADCAST_ROWS
from kilocast.models import binning, growing
from kilocast.models.boosting import SalesModel
from kilocast.models.encoding import VECTOR_COLUMN, FeatureEncoder
from kilocast.operators.features import with_row_features
from kilocast.storage.scratch import materialize
from tests.support import day, physical_plan, override_setting, values


def create_features_df(spark, num_rows, num_products, target_expr):
    def hash_bucket(name, num_buckets):
        return (
            F.pmod(F.xxhash64("id", F.lit(name)), F.lit(num_buckets))
            .cast("double")
            .alias(name)
        )

    df = spark.range(num_rows).select(
        F.col("id").alias("row_id"),
        F.date_add(F.lit(day(1)), hash_bucket("day", 90).cast("int")).alias(
            "sale_date"
        ),
        (F.col("id") % num_products).cast("double").alias("product"),
        *(
            hash_bucket(code, 3)
            for code in ("category", "city", "customer_group", "store_format")
        ),
        *(
            F.greatest(hash_bucket(name, 900) / 7 - 20, F.lit(0.0)).alias(name)
            for name in LAG_FEATURES
        ),
        hash_bucket("noise", 1000),
    )
    return with_row_features(
        df.withColumn("sales_kg", F.expr(target_expr).cast("double"))
    )


def collect_predictions(model, df):
    return values(model.predict(df), "prediction", by="row_id")


@pytest.fixture(scope="module")
def rows(spark):
    target_expr = "lag_1 / 4 + 9 * city + 40 * int(product = 7) + 90 * int(product = 3 AND city = 1)"
    return materialize(
        create_features_df(spark, 4000, 20, f"{target_expr} + noise / 97")
    )


def test_partitioning_and_checkpointing_do_not_change_predictions(rows, monkeypatch):
    settings = BoostingSettings(trees=2, max_leaves=16, row_fraction=0.7)
    baseline = collect_predictions(SalesModel.fit(rows, None, settings), rows)
    monkeypatch.setattr(binning, "_MIN_TASK_ROWS", 1000)
    monkeypatch.setattr(binning, "_MAX_TASK_ROWS", 1000)
    monkeypatch.setattr(growing, "_TREES_PER_CHECKPOINT", 1)
    assert collect_predictions(SalesModel.fit(rows, None, settings), rows) == baseline
    assert (
        collect_predictions(
            SalesModel.fit(rows, None, replace(settings, row_fraction=1)), rows
        )
        != baseline
    )


def test_finds_predictive_category_among_100k_features(spark):
    """A dense float32 feature matrix would take 20 GB for this dataset."""
    has_high_sales = F.col("row_id") < 30
    train_df = create_features_df(
        spark, 50_000, 50_000, "if(row_id < 30, 100, 1)"
    ).withColumn(
        "product", F.when(has_high_sales, 45_678.5).otherwise(F.col("product"))
    )
    stump_settings = BoostingSettings(trees=1, max_leaves=2, feature_fraction=1)
    model = SalesModel.fit(train_df, None, stump_settings)
    assert model.ensemble.numFeatures > 99_900
    assert len(model.encoder.encode(train_df).schema.json()) < 10_000
    assert np.array_equal(
        collect_predictions(model, train_df), values(train_df, "sales_kg", by="row_id")
    )


def test_encoding_avoids_json_parsing_and_preserves_precision(rows):
    encoder = FeatureEncoder.fit(rows)
    encoded_df = encoder.encode(rows)
    assembled_df = encoder.assemble(encoder.with_indicators(rows))
    assert "from_json" not in physical_plan(encoded_df)
    assert not encoded_df.schema[VECTOR_COLUMN].metadata
    assert values(encoded_df, VECTOR_COLUMN, by="row_id") == values(
        assembled_df, VECTOR_COLUMN, by="row_id"
    )


def test_rows_are_binned_into_blocks_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(binning, "_MIN_TASK_ROWS", 20_000)
    monkeypatch.setattr(binning, "_MAX_TASK_ROWS", 20_000)
    monkeypatch.setattr(binning, "_BATCHES_PER_BLOCK", 1)
    features_df = create_features_df(spark, 40_000, 20, "row_id").coalesce(1)
    _, blocks = binning.bin_features(features_df, FeatureEncoder.fit(features_df), 255)
    residuals_by_partition = (
        blocks.map(lambda block: block["errors"].tolist()).glom().collect()
    )
    first, second, third, fourth = np.arange(40_000).reshape(4, -1).tolist()
    assert residuals_by_partition == [[first, third], [second, fourth]]


def test_low_cardinality_features_are_bundled_without_changing_predictions(
    rows, monkeypatch
):
    def get_bundle_count_and_predictions():
        _, blocks = binning.bin_features(rows.coalesce(1), encoder, settings.max_bins)
        model = SalesModel.fit(rows.coalesce(1), None, settings, encoder)
        return len(blocks.first()["codes"]), collect_predictions(model, rows)

    encoder = FeatureEncoder.fit(rows)
    settings = BoostingSettings(trees=2)
    bundle_count, bundled_predictions = get_bundle_count_and_predictions()
    assert bundle_count <= 9
    monkeypatch.setattr(binning, "_MAX_BUNDLE_CODES", 0)
    assert get_bundle_count_and_predictions() == (14, bundled_predictions)


@pytest.mark.parametrize("min_leaf_rows", [20, 4000])
def test_scoring_matches_mllib_without_building_vectors(rows, min_leaf_rows):
    model = SalesModel.fit(
        rows, None, BoostingSettings(trees=4, min_leaf_rows=min_leaf_rows)
    )
    edge_cases_df = rows.withColumns(
        {
            "product": F.expr("if(row_id % 7 = 0, 99, product)"),
            "city": F.expr("if(row_id % 11 = 0, NULL, city)"),
            "lag_1": F.expr("if(row_id % 13 = 0, double('NaN'), lag_1)"),
        }
    )
    mllib_df = model.ensemble.transform(model.encoder.encode(edge_cases_df))
    expected = values(mllib_df, "prediction", by="row_id")
    assert collect_predictions(model, edge_cases_df) == pytest.approx(
        expected, rel=1e-12
    )
    assert "_retyped" in physical_plan(mllib_df)
    assert "_retyped" not in physical_plan(model.predict(edge_cases_df))


@pytest.mark.parametrize("max_leaves", [2, 64, 512])
def test_leaf_assignment_reads_each_bundle_at_most_once_per_64_leaves(rows, max_leaves):
    settings = BoostingSettings(trees=1, max_leaves=max_leaves, min_leaf_rows=2)
    encoder = FeatureEncoder.fit(rows)
    block = binning.bin_features(rows.coalesce(1), encoder, settings.max_bins, True)[
        1
    ].first()
    (tree,) = growing.fit_trees_in_task(
        [block], encoder.width, block["errors"].sum(), settings
    )
    leaves = tree.totals.keys() - tree.splits.keys()
    lookups = []

    class CodesSpy:
        def __getitem__(self, bundle):
            lookups.append(bundle)
            return block["codes"][bundle]

    assigned_leaves = growing._assign_leaves(tree, block | {"codes": CodesSpy()})
    assert set(assigned_leaves) == leaves and len(leaves) > max_leaves / 4
    assert max(np.bincount(lookups)) <= np.ceil(len(leaves) / 64)
    for leaf in leaves:
        residuals = block["errors"][assigned_leaves == leaf]
        assert tree.totals[leaf] == pytest.approx([len(residuals), residuals.sum()])


def test_scoring_avoids_joins_and_matches_shuffle_join_encoding(spark, rows):
    train_df = rows.withColumn(
        "product", F.expr("if(product = 7, double('NaN'), product)")
    )
    model = SalesModel.fit(train_df, None, BoostingSettings(trees=3))
    edge_cases_df = train_df.withColumns(
        {
            "product": F.expr(
                "CASE row_id % 7 WHEN 0 THEN 99 WHEN 1 THEN NULL ELSE product END"
            ),
            "city": F.expr(
                "CASE row_id % 11 WHEN 0 THEN -city WHEN 1 THEN NULL ELSE city END"
            ),
            "category": F.col("category").cast("bigint"),
        }
    )
    with override_setting(spark, BROADCAST_ROWS.key, 10):
        plan = physical_plan(model.predict(edge_cases_df))
        mllib_df = model.ensemble.transform(model.encoder.encode(edge_cases_df))
    assert "Join" not in plan and "Exchange" not in plan
    expected = values(mllib_df, "prediction", by="row_id")
    assert collect_predictions(model, edge_cases_df) == pytest.approx(
        expected, rel=1e-12
    )


def test_distributed_fit_runs_one_job_per_tree_level_and_matches_single_task_fit(
    spark, monkeypatch
):
    monkeypatch.setattr(binning, "_MIN_TASK_ROWS", 2000)
    monkeypatch.setattr(binning, "_MAX_TASK_ROWS", 2000)
    monkeypatch.setattr(growing, "_NODE_RANGES_PER_TASK", 1)
    train_df = create_features_df(
        spark, 8000, 3000, "lag_1 + 900 * int(product = 2999)"
    ).coalesce(3)
    encoder = FeatureEncoder.fit(train_df)
    _, blocks = binning.bin_features(train_df, encoder, 255)
    local_blocks = blocks.collect()
    settings = BoostingSettings(trees=2, max_leaves=8, min_leaf_rows=2)
    fit_args = (
        encoder.width,
        sum(block["errors"].sum() for block in local_blocks),
        settings,
    )
    collect_calls, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collect_calls.append(rdd) or original_collect(rdd)
    )
    distributed_trees = growing.fit_trees(blocks, *fit_args)
    assert len(collect_calls) == settings.trees * settings.depth
    for tree, local_tree in zip(
        distributed_trees,
        growing.fit_trees_in_task(local_blocks, *fit_args),
        strict=True,
    ):
        assert tree.splits == local_tree.splits and tree.totals[1][0] == 8000
        np.testing.assert_equal(tree.totals, local_tree.totals)


def test_binning_materializes_batches_and_matches_prematerialized_input(
    spark, monkeypatch
):
    def materialize_spy(df, **options):
        row_counts.append((materialized_df := materialize(df, **options)).count())
        return materialized_df

    row_counts = []
    train_df = materialize(create_features_df(spark, 30_000, 20, "noise")).coalesce(1)
    monkeypatch.setattr(binning, "materialize", materialize_spy)
    encoder = FeatureEncoder.fit(train_df)
    from_batches, from_rows = (
        binning.bin_features(train_df, encoder, 32, is_materialized)
        for is_materialized in (False, True)
    )
    assert row_counts == [3]
    np.testing.assert_equal(from_batches[0].edges, from_rows[0].edges)
    np.testing.assert_equal(from_batches[1].collect(), from_rows[1].collect())
