"""Bin training rows, encoding each feature as a *cell* index: ``input * max_bins + bin``.

``input`` is the index in the model's feature vector. A categorical column stores only the cell of
its active indicator, so row size does not depend on cardinality.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from io import BytesIO
from itertools import count, islice
from math import ceil
from typing import TypedDict

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from kilocast.models.encoding import FeatureEncoder
from kilocast.operators.vocabulary import SLOT_COLUMNS
from kilocast.schema import WEIGHT
from kilocast.storage.scratch import materialize

# Every tree level scans all partitions, so they should be neither too small nor skewed.
_MIN_TASK_ROWS = 100_000
_MAX_TASK_ROWS = 2_000_000
_BATCHES_PER_BLOCK = 12
_MIN_EDGE_SAMPLE_ROWS = 10_000

# A reader loads all of a file's serialised batches into memory at once.
_BATCHES_PER_FILE = 8 * _BATCHES_PER_BLOCK

# A bundle's totals are unpacked at every tree node, so bundling only helps with few distinct codes.
_MIN_ROWS_PER_CODE = 64
_MAX_BUNDLE_CODES = 2048


class BinnedBlock(TypedDict):
    """A block of binned rows: the ``cells`` of each feature, and each row's index into them.

    Features with few distinct value combinations, such as a series with its product and city, form
    a *bundle*, stored in ``codes`` as one code per row. ``places`` holds each feature's bundle
    index and a lookup array from that bundle's codes to indices into the feature's cells.

    This is a plain dictionary so that executors can store and read it without the library installed.
    """

    cells: Sequence[np.ndarray]
    places: Sequence[tuple[int, np.ndarray]]
    codes: Sequence[np.ndarray]
    hashes: np.ndarray | None
    errors: np.ndarray


@dataclass(frozen=True)
class Bins:
    """The vector index of each numeric input, and its upper bin ``edges`` keyed by that index."""

    inputs: Mapping[str, int]
    edges: Mapping[int, np.ndarray]
    max_bins: int

    @classmethod
    def fit(
        cls,
        drawn: pa.Table,
        counts: np.ndarray | None,
        inputs: Mapping[str, int],
        max_bins: int,
    ) -> Bins:
        """Fit equal-frequency bins to the sampled rows in ``drawn``, weighted by ``counts``."""
        edges, bin_numbers = {}, np.arange(1, max_bins)
        for name, index in inputs.items():
            values, value_indices = np.unique(
                drawn[name].to_numpy(), return_inverse=True
            )
            edges[index] = (values[:-1] + values[1:]) / 2
            if len(values) > max_bins:
                cum_counts = np.bincount(value_indices, counts).cumsum()
                target_counts = np.full(
                    len(bin_numbers), cum_counts[-1] / max_bins
                ).cumsum()
                nearest = np.searchsorted(
                    (cum_counts[:-1] + cum_counts[1:]) / 2, target_counts, "right"
                )
                edge_indices = (
                    np.maximum.accumulate(nearest - bin_numbers) + bin_numbers
                )
                edges[index] = edges[index][
                    edge_indices[edge_indices < len(values) - 1]
                ]
        return cls(inputs, edges, max_bins)

    def block(self, examples: pa.Table) -> BinnedBlock:
        """Bin rows that have the columns from ``training_columns``."""
        features = []
        for name, index in self.inputs.items():
            cells = index * self.max_bins + np.arange(len(self.edges[index]) + 1)
            features.append(
                (cells, np.searchsorted(self.edges[index], examples[name].to_numpy()))
            )
        for name in SLOT_COLUMNS.values():
            cells = examples[name].to_numpy().astype(np.int64) * self.max_bins
            features.append(np.unique(cells, return_inverse=True))
        cells, cell_indices = zip(*sorted(features, key=lambda feature: feature[0][0]))
        codes, code_lookups = _bundle_features(cell_indices, [*map(len, cells)])
        return BinnedBlock(
            cells=cells,
            places=code_lookups,
            codes=codes,
            hashes=examples["_hash"].to_numpy().astype(np.uint32),
            errors=examples[WEIGHT].to_numpy(),
        )


def training_columns(train: DataFrame, numeric_columns: Iterable[str]) -> list[Column]:
    """Return the columns needed for fitting, to select once ``train`` has its slot columns."""
    return [
        *(F.col(name).cast("double") for name in (*numeric_columns, WEIGHT)),
        *map(F.col, SLOT_COLUMNS.values()),
        _row_hash(train).alias("_hash"),
    ]


def is_sampled_for_edges(row_count: Column, max_bins: int) -> Column:
    """Flag about ``max_bins ** 2`` rows for fitting bin edges, as in MLlib. All rows are binned."""
    return (F.col("_hash") / 2**32 + 0.5) * row_count < max(
        max_bins**2, _MIN_EDGE_SAMPLE_ROWS
    )


def bin_features(
    train: DataFrame, encoder: FeatureEncoder, max_bins: int, is_stored: bool = False
) -> tuple[Bins, RDD[BinnedBlock]]:
    """Bin all feature rows map-side and distribute the blocks round-robin across partitions.

    Features are computed per series, so a block of adjacent rows has few distinct categories. The
    rows are read twice, so they are materialised first unless ``train`` already ``is_stored``.
    They are written as whole Arrow batches, so that Spark converts each row only once.
    """
    row_count = encoder.vocabulary.train_rows
    numeric_inputs = encoder.numeric_inputs
    examples_df = encoder.vocabulary.with_slots(train).select(
        training_columns(train, numeric_inputs)
    )
    is_sampled = is_sampled_for_edges(F.lit(row_count), max_bins)
    if is_stored:
        hashed_df = train.withColumn("_hash", _row_hash(train))
        sample_df = hashed_df.filter(is_sampled).select(
            *(F.col(name).cast("double") for name in numeric_inputs)
        )
    else:
        serialised_df = _serialise_batches(examples_df, is_sampled, [*numeric_inputs])
        serialised_df = materialize(serialised_df, maxRecordsPerFile=_BATCHES_PER_FILE)
        examples_df = serialised_df.select("parcel")
        sample_df = serialised_df.select(F.inline("drawn"))
    sample_counts = sample_df.groupBy(*numeric_inputs).count().toArrow()
    bins = Bins.fit(
        sample_counts, sample_counts["count"].to_numpy(), numeric_inputs, max_bins
    )

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_ids = count(TaskContext.get().partitionId())
        batches = batches if is_stored else _deserialise_batches(batches)
        while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
            block = pickle.dumps(bins.block(pa.Table.from_batches(block_batches)))
            yield pa.record_batch(
                {"turn": pa.array([next(partition_ids)], pa.int32()), "block": [block]}
            )

    num_cores = train.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = ceil(row_count / _MAX_TASK_ROWS / num_cores)
    num_partitions = min(tasks_per_core * num_cores, ceil(row_count / _MIN_TASK_ROWS))
    blocks_df = examples_df.mapInArrow(
        bin_partition, "turn int, block binary"
    ).repartitionById(num_partitions, "turn")
    return bins, blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def _serialise_batches(
    examples_df: DataFrame, is_sampled: Column, numeric_columns: list[str]
) -> DataFrame:
    """Serialise each batch to a compressed ``parcel``, with sampled numeric inputs in ``drawn``."""

    def serialise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            buffer = BytesIO()
            with pa.ipc.new_stream(buffer, batch.schema, options=options) as stream:
                stream.write(batch)
            sampled_rows = (
                batch.select(numeric_columns)
                .filter(batch["_is_drawn"])
                .to_struct_array()
            )
            sample = pa.ListArray.from_arrays([0, len(sampled_rows)], sampled_rows)
            yield pa.record_batch({"parcel": [buffer.getvalue()], "drawn": sample})

    sample_schema = StructType([examples_df.schema[name] for name in numeric_columns])
    schema = StructType().add("parcel", "binary").add("drawn", ArrayType(sample_schema))
    return examples_df.withColumn("_is_drawn", is_sampled).mapInArrow(
        serialise_partition, schema
    )


def _deserialise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["parcel"]:
            yield from pa.ipc.open_stream(payload.as_py())


def _row_hash(train: DataFrame) -> Column:
    return F.hash(*train.columns)


def _bundle_features(
    features: Sequence[np.ndarray], sizes: Sequence[int]
) -> tuple[list[np.ndarray], list[tuple[int, np.ndarray]]]:
    """Build a block's ``codes`` and ``places`` from per-row cell indices and feature ``sizes``."""
    max_codes = min(len(features[0]) // _MIN_ROWS_PER_CODE, _MAX_BUNDLE_CODES)
    codes, code_counts, code_lookups = [], [], []
    for cell_indices, size in zip(features, sizes):
        for bundle in reversed(range(len(codes))):
            if max(size, code_counts[bundle]) > max_codes:
                continue
            pair_codes = codes[bundle] * size + cell_indices
            is_observed = np.zeros(code_counts[bundle] * size, bool)
            is_observed[pair_codes] = True
            if len(observed_codes := np.flatnonzero(is_observed)) <= max_codes:
                codes[bundle], code_counts[bundle] = (is_observed.cumsum() - 1)[
                    pair_codes
                ], len(observed_codes)
                code_lookups = [
                    (i, lookup[observed_codes // size] if i == bundle else lookup)
                    for i, lookup in code_lookups
                ]
                code_lookups.append((bundle, observed_codes % size))
                break
        else:
            code_lookups.append((len(codes), np.arange(size)))
            codes.append(cell_indices)
            code_counts.append(size)
    return [
        bundle_codes.astype(np.min_scalar_type(size))
        for bundle_codes, size in zip(codes, code_counts)
    ], code_lookups
