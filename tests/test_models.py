"""Tests for model training and scoring on synthetic panel data with a known pattern."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilocast import (
    BoostingSettings,
    SalesDataError,
    SalesHistory,
    load_model,
    save_model,
)
from kilocast.functions import metrics
from kilocast.functions.lags import LAG_FEATURES
from kilocast.jobs import training
from kilocast.limits import MEMORY_ROWS
from kilocast.models import binning
from kilocast.models.boosting import SalesModel
from kilocast.models.encoding import VECTOR_COLUMN, FeatureEncoder
from kilocast.models.per_product import ProductModels
from kilocast.models.recursive import forecast_recursively
from kilocast.operators.features import add_features, with_row_features
from kilocast.storage import files, scratch
from tests.support import (
    SimulatedJobFailure,
    assert_dataframes_equal,
    create_history_df,
    sale,
    override_setting,
    stop,
    values,
)

FEW_TREES = BoostingSettings(trees=2)


def seasonal_sale(day_number, product, city):
    weekend_effect = 30 * (day_number % 7 in (6, 0))
    noise = (7 * day_number + 3 * product + city) % 5
    return sale(
        day_number,
        20 * product + 10 * city + weekend_effect + noise,
        product=product,
        city=city,
    )


def generate_sales_panel(days, products=4, cities=3):
    return [
        seasonal_sale(day_number, product, city)
        for day_number in days
        for product in range(1, products + 1)
        for city in range(1, cities + 1)
    ]


@pytest.fixture(scope="module")
def history(spark):
    return SalesHistory.clean(
        create_history_df(spark, generate_sales_panel(range(1, 181)))
    ).with_stored_features()


@pytest.fixture(scope="module")
def holdout(history):
    return history.train_and_holdout()[1]


@pytest.fixture(scope="module")
def model(history):
    return training.fit_before_holdout(history, FEW_TREES)


def test_later_trees_add_residuals_scaled_by_learning_rate(spark):
    """With two stumps and two independent effects, the second stump fully fits the weaker effect."""
    sales = [
        sale(kg=100 * a + 10 * b, product=a, city=b) for a in (0, 1) for b in (0, 1)
    ] * 30
    no_lag_history = SalesHistory.clean(
        create_history_df(spark, sales), series=["row_id"]
    )
    stump_settings = BoostingSettings(trees=2, max_leaves=2, feature_fraction=1)
    scored_df = training.fit_on_everything(no_lag_history, stump_settings).predict(
        no_lag_history.features()
    )
    predictions = values(scored_df.select("prediction").distinct(), "prediction")
    assert predictions == pytest.approx([4.75, 5.25, 104.75, 105.25])


def test_fit_is_independent_of_partitioning_and_row_order(history, holdout, model):
    shuffled_df = (
        history.features().repartition(5).sortWithinPartitions(F.desc("sales_kg"))
    )
    refitted_model = training.fit_before_holdout(
        replace(history, stored_features=shuffled_df), FEW_TREES
    )
    assert_dataframes_equal(refitted_model.predict(holdout), model.predict(holdout))


@pytest.mark.parametrize(
    "fit", [training.fit_before_holdout, training.fit_on_everything]
)
def test_fit_does_not_rematerialize_stored_features(history, holdout, fit, monkeypatch):
    reference_model = fit(replace(history, stored_features=None), FEW_TREES)
    monkeypatch.setattr(binning, "materialize", stop)
    assert_dataframes_equal(
        fit(history, FEW_TREES).predict(holdout), reference_model.predict(holdout)
    )


def test_one_hot_encodes_known_levels_and_ignores_unseen_levels(spark, model):
    sales = [sale(product=4, city=3), sale(product=1, city=1), sale(product=1, city=9)]
    encoded_df = model.encoder.encode(add_features(create_history_df(spark, sales)))
    last, first, unseen = (
        vector.toArray()[8:]
        for vector in values(encoded_df, VECTOR_COLUMN, by="row_id")
    )
    source_columns = np.repeat(*zip(*model.encoder.input_counts))[8:]
    assert len(first) + 8 == model.vocabulary.width
    assert first.sum() == last.sum() == 6
    assert list(source_columns[first > last]) == ["product", "city", "prod_city"]
    assert list(source_columns[unseen > 0]) == [
        "category",
        "product",
        "customer_group",
        "store_format",
    ]


class TestHighCardinalityFeatures:
    SALES = generate_sales_panel(range(1, 45), products=30, cities=20)

    @pytest.fixture(scope="class")
    @classmethod
    def history(cls, spark):
        return SalesHistory.clean(
            create_history_df(spark, cls.SALES)
        ).with_stored_features()

    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark, history, tmp_path_factory):
        model_dir = str(tmp_path_factory.mktemp("model"))
        summary = training.train(history, model_dir, FEW_TREES).first()
        model = load_model(spark, model_dir)
        assert (
            summary.feature_count
            == model.ensemble.numFeatures
            == model.vocabulary.width
            > 600
        )
        return model

    def test_exported_vectors_match_model_encoding(self, history, model, outputs):
        exported_df = training.export_training_rows(history, model.vocabulary, outputs)
        encoded_df = model.encoder.encode(history.features())
        for expected, actual in (
            encoded_df.join(exported_df, "row_id")
            .select(VECTOR_COLUMN, "features")
            .collect()
        ):
            assert np.array_equal(expected.toArray(), actual.toArray())
        scored_df = model.ensemble.transform(
            exported_df.withColumnRenamed("features", VECTOR_COLUMN)
        )
        expected_df = model.predict(history.features()).select("row_id", "prediction")
        assert_dataframes_equal(scored_df.select(*expected_df.columns), expected_df)

    def test_target_does_not_leak_into_feature_vector(self, spark):
        def encode_last_row(kg):
            sales_df = create_history_df(
                spark, [*self.SALES, sale(45, kg, product=7, city=7)]
            )
            encoded_df = FeatureEncoder.fit(sales_df).encode(add_features(sales_df))
            return encoded_df.orderBy(F.desc("row_id")).first()[VECTOR_COLUMN]

        assert encode_last_row(24.5) == encode_last_row(455.5)


def test_encoder_fit_raises_on_empty_training_set(history):
    with pytest.raises(SalesDataError, match="no rows to train on"):
        FeatureEncoder.fit(history.rows.filter("sales_kg < 0"))


def test_interrupted_save_preserves_previous_model(
    spark, model, holdout, tmp_path, monkeypatch
):
    model_dir = str(tmp_path / "model")
    new_model = replace(model, settings=replace(FEW_TREES, seed=1))
    with pytest.raises(FileNotFoundError):
        load_model(spark, model_dir)
    save_model(model, model_dir)
    with monkeypatch.context() as patched, pytest.raises(SimulatedJobFailure):
        patched.setattr(files, "create_document", stop)
        save_model(new_model, model_dir)

    restored_model = load_model(spark, model_dir)
    assert (restored_model.settings, restored_model.cleaning) == (
        model.settings,
        model.cleaning,
    )
    assert_dataframes_equal(restored_model.predict(holdout), model.predict(holdout))
    save_model(new_model, model_dir)
    assert load_model(spark, model_dir).settings == new_model.settings


def test_loaded_model_scores_without_being_saved_again(
    spark, model, holdout, tmp_path, monkeypatch
):
    save_model(model, str(tmp_path))
    expected_df = replace(model, ensemble=model.ensemble.copy()).predict(holdout)
    monkeypatch.setattr(scratch, "new_folder", stop)
    assert_dataframes_equal(
        load_model(spark, str(tmp_path)).predict(holdout), expected_df
    )


def test_candidate_fit_does_not_rematerialize_stored_table(
    history, model, tmp_path, monkeypatch
):
    save_model(model, str(tmp_path))
    monkeypatch.setattr(binning, "materialize", stop)
    features_df = history.features().withColumn("source", F.lit("feed"))
    _, candidate = training.promote_if_better(
        features_df, str(tmp_path), is_stored=True
    ).collect()
    assert candidate.train_rows + candidate.test_rows == history.stats.kept_rows
    assert candidate.rmse < candidate.baseline_rmse / 4


def test_recursive_forecast_computes_lags_from_previous_predictions(history, model):
    forecast_df = forecast_recursively(model, history, 16)
    sales_by_series = {}
    for *series_key, kg in values(
        history.rows, "product", "city", "sales_kg", by="row_id"
    ):
        sales_by_series.setdefault(tuple(series_key), []).append(kg)
    rows = forecast_df.orderBy("lead_day").collect()
    assert len(rows) == 16 * len(sales_by_series)
    for row in rows:
        prior_kg = sales_by_series[row.product, row.city]
        expected = [
            prior_kg[-1],
            prior_kg[-7],
            prior_kg[-14],
            np.mean(prior_kg[-7:]),
            np.mean(prior_kg[-14:]),
        ]
        assert [row[name] for name in LAG_FEATURES] == pytest.approx(expected)
        prior_kg.append(row.prediction)
    rescored_df = model.predict(with_row_features(forecast_df.drop("prediction")))
    assert_dataframes_equal(forecast_df, rescored_df.select(*forecast_df.columns))


def test_long_recursive_forecast_does_not_materialize_intermediate_steps(
    spark, model, monkeypatch
):
    short_history = SalesHistory.clean(
        create_history_df(spark, generate_sales_panel(range(1, 4)))
    )
    assert len(model.forest.roots) == FEW_TREES.trees
    monkeypatch.setattr(scratch, "new_folder", stop)
    forecast_df = forecast_recursively(model, short_history, 100)
    rescored_df = model.predict(with_row_features(forecast_df.drop("prediction")))
    assert forecast_df.count() == 100 * 12
    assert_dataframes_equal(forecast_df, rescored_df.select(*forecast_df.columns))


def test_each_product_uses_its_own_model_or_falls_back_to_mean(
    spark, history, holdout, tmp_path
):
    train_df = history.train_and_holdout()[0].filter(
        "product = 2 OR (product = 1 AND month > 1) OR (product = 3 AND month = 1)"
    )
    ProductModels.fit(train_df, history.stats, str(tmp_path), FEW_TREES)
    models = ProductModels.load(spark, str(tmp_path))
    scored_df = models.predict(holdout)
    metrics_df = scored_df.groupBy("product", "method").agg(
        F.count("*").alias("rows"),
        metrics.rmse().alias("rmse"),
        F.avg("prediction").alias("kg"),
    )
    results = first, second, sparse, unseen = metrics_df.orderBy("product").collect()
    assert [row.method for row in results] == [
        "model",
        "model",
        "product_mean",
        "global_mean",
    ]
    assert sum(row.rows for row in results) == holdout.count()
    assert max(first.rmse, second.rmse) < sparse.rmse / 4
    assert sparse.kg == pytest.approx(
        np.mean(values(train_df.filter("product = 3"), "sales_kg"))
    )
    assert unseen.kg == pytest.approx(np.mean(values(train_df, "sales_kg")))

    product_holdout_df = holdout.filter("product = 1")
    expected_df = SalesModel.fit(
        train_df.filter("product = 1"), history.stats, FEW_TREES
    ).predict(product_holdout_df)
    assert_dataframes_equal(
        scored_df.filter("product = 1").select(*expected_df.columns), expected_df
    )
    assert_dataframes_equal(models.model_of(1).predict(product_holdout_df), expected_df)
    assert models.model_of(3) is None


def test_batched_fit_of_small_products_matches_individual_fit(spark, history, tmp_path):
    train_df = history.train_and_holdout()[0].filter(
        "product = 1 OR (product = 2 AND month > 1)"
    )
    features_df = history.features().withColumn(
        "city", F.expr("if(dayofweek = 2, 9, city)")
    )
    settings = replace(FEW_TREES, max_leaves=4, max_bins=8, row_fraction=0.8)

    def fit_and_score(max_in_memory_rows):
        with override_setting(spark, MEMORY_ROWS.key, max_in_memory_rows):
            models = ProductModels.fit(train_df, history.stats, str(tmp_path), settings)
            return files.list_names(spark, f"{models.version}/models"), models.predict(
                features_df
            )

    individual_models, batched_fit_df = fit_and_score(1000)
    assert individual_models == []
    individual_models, individual_fit_df = fit_and_score(400)
    assert len(individual_models) == 1
    assert_dataframes_equal(batched_fit_df, individual_fit_df)
