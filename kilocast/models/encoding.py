"""Encode feature rows as sparse vectors for MLlib tree models.

A vector holds the numeric features, then a one-hot indicator for each categorical level in the
vocabulary, then any extra inputs. Unseen levels encode as all zeros. Each level's slot (vector
index) is looked up with a join, so the vocabulary never has to be collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilocast.functions.sales import CATEGORICAL_COLUMNS
from kilocast.operators.extra_inputs import input_columns
from kilocast.operators.features import NUMERIC_FEATURES
from kilocast.operators.vocabulary import SLOT_COLUMNS, Vocabulary, sparse_features
from kilocast.schema import CODES, SalesDataError

INDICATOR_COLUMNS = [*SLOT_COLUMNS.values()]
VECTOR_COLUMN = "_vector"


@dataclass(frozen=True)
class FeatureEncoder:
    """Builds feature vectors from a model's vocabulary and its named ``extra_inputs``."""

    vocabulary: Vocabulary
    extra_inputs: Sequence[str] = ()

    @classmethod
    def fit(
        cls, train_df: DataFrame, extra_inputs: Sequence[str] = ()
    ) -> FeatureEncoder:
        """Fit the vocabulary on cleaned training data. Feature columns are not required."""
        vocabulary = Vocabulary.fit(train_df)
        if not vocabulary.train_rows:
            raise SalesDataError("There are no rows to train on")
        return cls(vocabulary, extra_inputs)

    @property
    def input_counts(self) -> list[tuple[str, int]]:
        """The name and slot count of each feature or categorical column, in vector order."""
        return [
            *((name, 1) for name in NUMERIC_FEATURES),
            *((name, self.vocabulary.sizes[name]) for name in CATEGORICAL_COLUMNS),
            *((name, 1) for name in self.extra_inputs),
        ]

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return self.vocabulary.width + len(self.extra_inputs)

    @property
    def numeric_inputs(self) -> dict[str, int]:
        """The vector index of each numeric passthrough column."""
        extras = enumerate(input_columns(self.extra_inputs), self.vocabulary.width)
        return {name: index for index, name in (*enumerate(NUMERIC_FEATURES), *extras)}

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``VECTOR_COLUMN``. Requires the five code columns and the numeric features."""
        vector = F.arrow_udf(_retyped, VectorUDT())(self._parts(df))
        return (
            self.with_indicators(df)
            .withColumn(VECTOR_COLUMN, vector)
            .drop(*INDICATOR_COLUMNS)
        )

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add ``INDICATOR_COLUMNS``: the active one-hot slots, which depend only on the codes."""
        return self.vocabulary.with_slots(df)

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add ``VECTOR_COLUMN`` after ``with_indicators``, for plans that encode many times.

        The JSON round trip is lossless. It costs more per row than ``encode``, but does not
        hold a Python worker for each use.
        """
        vector_json = F.to_json(F.struct(self._parts(df).alias(VECTOR_COLUMN)))
        parsed = F.from_json(vector_json, StructType().add(VECTOR_COLUMN, VectorUDT()))
        return df.withColumn(VECTOR_COLUMN, parsed[VECTOR_COLUMN])

    def features(self, df: DataFrame) -> list[Column]:
        """Return the five code columns, numeric features and extra inputs, cast to double."""
        base_columns = (
            F.col(name).cast("double") for name in (*CODES, *NUMERIC_FEATURES)
        )
        return [*base_columns, *self._extras(df)]

    def _parts(self, df: DataFrame) -> Column:
        """Build the sparse vector as a struct column.

        VectorAssembler would put a name for every level into the schema, and so into each task.
        """
        return sparse_features(self.vocabulary.width, self._extras(df))

    def _extras(self, df: DataFrame) -> list[Column]:
        """Return the extra input columns as doubles, using 0 for any missing from ``df``."""
        return [
            F.col(name).cast("double") if name in df.columns else F.lit(0.0)
            for name in input_columns(self.extra_inputs)
        ]


def _retyped(parts: pa.Array) -> pa.Array:
    """Identity UDF. Spark cannot cast a struct to a vector, but a UDF can return it as one."""
    return parts
