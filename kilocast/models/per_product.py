"""Train and score a separate model for each product.

Each uses the same algorithm as the global model. Products whose rows fit in a task's memory are
fitted and scored together as ``SmallModels``. Each larger product runs its own Spark jobs, on data
first partitioned by product so that it reads only its own partition. Both paths produce identical
trees.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.limits import MEMORY_ROWS
from kilocast.models import store
from kilocast.models.boosting import SalesModel
from kilocast.models.settings import DEFAULT_SETTINGS, BoostingSettings
from kilocast.models.small_models import SmallModels
from kilocast.operators.cleaning import CleaningStats
from kilocast.operators.skew import join_lookup_table
from kilocast.schema import PREDICTION, WEIGHT, SalesDataError
from kilocast.session import map_concurrently
from kilocast.storage import files, scratch

MIN_PRODUCT_ROWS = 200

_PRODUCTS_IN_MEMORY = 64


@dataclass(frozen=True)
class ProductModels:
    """A saved ``version`` of the per-product models, with the global mean training weight.

    ``products`` has each product's ``train_rows`` and ``mean_kg``, and its ``model_no`` if any.
    Products with at most ``small_rows`` training rows use ``SmallModels``.
    """

    version: str
    products: DataFrame
    mean_kg: float
    small_rows: int = 0

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        cleaning: CleaningStats,
        path: str,
        settings: BoostingSettings = DEFAULT_SETTINGS,
        min_rows: int = MIN_PRODUCT_ROWS,
    ) -> ProductModels:
        """Fit each product with at least ``min_rows`` rows and save a new version in ``path``."""
        spark = train_df.sparkSession
        row_count = F.col("train_rows")
        mean_kg = train_df.agg(F.avg(WEIGHT)).first()[0]
        if mean_kg is None:
            raise SalesDataError("There are no rows to train on")
        version_path = store.next_version_path(spark, path)
        product_stats_df = train_df.groupBy("product").agg(
            F.count("*").alias("train_rows"), F.avg(WEIGHT).alias("mean_kg")
        )
        model_no = F.when(row_count >= min_rows, F.monotonically_increasing_id())
        product_stats_df.withColumn("model_no", model_no).write.parquet(
            f"{version_path}/products"
        )

        def fit_and_save(model_id: int, df: DataFrame) -> None:
            store.save_model(
                SalesModel.fit(df, cleaning, settings),
                f"{version_path}/models/{model_id}",
            )

        products_df = spark.read.parquet(f"{version_path}/products").dropna(
            subset="model_no"
        )

        def get_training_rows(subset_df: DataFrame) -> DataFrame:
            return join_lookup_table(
                train_df, subset_df.select("product", "model_no"), ["product"], "inner"
            )

        row_limit = MEMORY_ROWS.of(spark)
        small_df = products_df.filter(row_count <= row_limit)
        large_df = products_df.filter(row_count > row_limit)
        SmallModels(spark, f"{version_path}/small").fit(
            get_training_rows(small_df), cleaning, settings
        )
        _RowsByModel.write(get_training_rows(large_df)).for_each(fit_and_save)
        manifest = {
            "settings": asdict(settings),
            "mean_kg": mean_kg,
            "small_rows": row_limit,
        }
        files.create_document(spark, f"{version_path}/{store.MANIFEST_FILE}", manifest)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProductModels:
        """Load the latest version saved in ``path``. The trees are loaded lazily."""
        version_path = store.current_version_path(spark, path)
        manifest = files.read_document(spark, f"{version_path}/{store.MANIFEST_FILE}")
        products_df = spark.read.parquet(f"{version_path}/products")
        return cls(
            version_path,
            products_df,
            manifest["mean_kg"],
            manifest.get("small_rows", 0),
        )

    def model_of(self, product: float) -> SalesModel | None:
        """Return the model for ``product``, or ``None`` if it has no model."""
        row = (
            self.products.filter(F.col("product") == product)
            .dropna(subset="model_no")
            .first()
        )
        if row and row.train_rows <= self.small_rows:
            return self._small.model(row.model_no)
        return self._model(row.model_no) if row else None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the product's ``train_rows``, the ``prediction``, and the ``method`` used.

        Products without a model fall back to their training mean, and unseen products to the
        global mean.
        """
        spark = df.sparkSession
        method = (
            F.when(F.col("train_rows") == 0, "global_mean")
            .when(F.col("model_no").isNull(), "product_mean")
            .otherwise("model")
        )
        unseen_defaults = {"train_rows": 0, "mean_kg": self.mean_kg}
        joined_df = join_lookup_table(df, self.products, ["product"]).fillna(
            unseen_defaults
        )
        joined_df = scratch.materialize(joined_df.withColumn("method", method))
        modelled_df = joined_df.dropna(subset="model_no")
        is_small = F.col("train_rows") <= self.small_rows
        output_path = scratch.new_folder(spark, "predictions")

        def score_product(model_id: int, product_df: DataFrame) -> None:
            self._model(model_id).predict(product_df.drop("mean_kg")).write.parquet(
                f"{output_path}/{model_id}"
            )

        _RowsByModel.write(modelled_df.filter(~is_small)).for_each(score_product)
        fallback_df = joined_df.filter(F.col("model_no").isNull()).drop("model_no")
        fallback_df = fallback_df.withColumnRenamed("mean_kg", PREDICTION)
        scored_df = spark.read.schema(fallback_df.schema).parquet(
            output_path, recursiveFileLookup=True
        )
        if self.small_rows:
            small_scored_df = self._small.predict(
                modelled_df.filter(is_small).drop("mean_kg")
            )
            scored_df = scored_df.unionByName(small_scored_df.drop("model_no"))
        return scored_df.unionByName(fallback_df)

    @property
    def _small(self) -> SmallModels:
        return SmallModels(self.products.sparkSession, f"{self.version}/small")

    def _model(self, model_id: int) -> SalesModel:
        return store.load_model(
            self.products.sparkSession, f"{self.version}/models/{model_id}"
        )


@dataclass(frozen=True)
class _RowsByModel:
    """A Parquet dataset in scratch storage, partitioned by ``model_no``."""

    folder: str
    rows: DataFrame

    @classmethod
    def write(cls, df: DataFrame) -> _RowsByModel:
        """Write ``df`` to scratch storage, partitioned by ``model_no``.

        Rebalancing gives a small product one file, and spreads a large one over many tasks.
        """
        path = f"{scratch.new_folder(df.sparkSession, 'products')}/rows"
        df.hint("rebalance", "model_no").write.parquet(path, partitionBy="model_no")
        return cls(path, df.sparkSession.read.schema(df.schema).parquet(path))

    def for_each(self, func: Callable[[int, DataFrame], None]) -> None:
        """Call ``func`` concurrently with each partition's ``model_no`` and rows."""
        spark = self.rows.sparkSession
        schema = self.rows.drop("model_no").schema

        def process_partition(model_id: int) -> None:
            with scratch.scope(spark):
                func(
                    model_id,
                    spark.read.schema(schema).parquet(
                        f"{self.folder}/model_no={model_id}"
                    ),
                )

        model_rows = self.rows.select("model_no").dropna().distinct().toLocalIterator()
        while batch := [
            row.model_no for row in islice(model_rows, _PRODUCTS_IN_MEMORY)
        ]:
            map_concurrently(
                spark,
                process_partition,
                batch,
                at_once=spark.sparkContext.defaultParallelism,
            )
