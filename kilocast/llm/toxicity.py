"""A toxicity classifier: FTRL-proximal logistic regression over hashed words and word pairs.

Every coordinate has its own learning rate, and its weight stays exactly 0 until its accumulated
gradient exceeds the L1 threshold. Tasks train on shards of the examples in parallel; after each
round Spark averages their states, and the next round starts from that average. The resulting
sparse weights are then used to score every text without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kilocast.llm.batches import release_memory
from kilocast.llm.frames import materialise, encode_utf8
from kilocast.operators.skew import join_lookup_table

_WORD = re.compile(r"\w+")
# Words and pairs hash to separate index ranges, so the many pairs never collide with words.
_HASH_BITS = 22
_BIAS_INDEX = 2 << _HASH_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bigrams, and skip-grams over one and two words.
_PAIR_DISTANCES = (1, 2, 3)
_PAIR_FEATURE_VALUE = 0.25
_MAX_FEATURE_COUNT = 3
_STATE_SCHEMA = "coordinate int, z float, n float"


@dataclass(frozen=True)
class FtrlSettings:
    """Training hyperparameters for the classifier.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``, with
    ``l1`` and ``l2`` regularisation. ``toxic_weight`` is the class weight of toxic examples. Each
    update drops a ``dropout`` fraction of the features, so that rare insults are learned even when
    they co-occur with common ones.

    Each of the ``rounds`` runs ``passes`` epochs over shards of about ``shard_bytes`` of text.
    Labelled documents are downsampled to at most ``max_examples`` by a hash of their ids.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 12.0
    l2: float = 0.01
    toxic_weight: float = 3.0
    dropout: float = 0.15
    rounds: int = 3
    passes: int = 4
    shard_bytes: int = 16 << 20
    max_examples: int = 100_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from summed adjusted gradients ``z`` and summed squared gradients ``n``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model storing only the non-zero weights: usually hundreds out of 2**23 + 1."""

    coordinates: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic, based only on its words.

        Null, empty and wordless texts get the bias-only score. Identical texts get the same score.
        """

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            release_memory()
            weights = _to_dense(self.coordinates, self.weights)
            for texts in batches:
                examples = (features(text.as_py()) for text in texts)
                margins = np.array(
                    [weights[indices] @ values for indices, values in examples], float
                )
                yield pa.array(_sigmoid(margins))

        return toxicity(encode_utf8(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit on the documents whose id is labelled 0 or 1 in ``labels``. Training is deterministic.

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. A null
    text is treated as empty. Duplicate rows count once, and no other columns are read. With no
    training examples, all texts score 0.5.
    """
    texts_df = docs.select(
        F.col(id_column).alias("id"), encode_utf8(text_column).alias("text")
    )
    labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y")
    )
    sampled_labels_df = materialise(
        labels_df.filter(F.col("y").isin(0, 1))
        .groupBy("id")
        .agg(F.max("y").alias("y"))
        .join(texts_df.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(settings.max_examples)
    )
    examples_df = materialise(
        join_lookup_table(texts_df, sampled_labels_df, ["id"], "inner").distinct()
    )
    total_bytes = examples_df.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_shards = ceil(total_bytes / settings.shard_bytes)
    sharded_df = examples_df.withColumn("order", F.xxhash64("id", "text"))
    sharded_df = sharded_df.withColumn(
        "shard", F.pmod("order", F.lit(num_shards)).cast("int")
    )

    state = pa.table(
        {"coordinate": np.empty(0, np.int32), "z": np.empty(0), "n": np.empty(0)}
    )
    for _ in range(settings.rounds):
        state = _train_round(sharded_df, num_shards, state, settings)
    coordinates, z, n = (column.to_numpy() for column in state.columns)
    weights = settings.weights(z, n)
    return ToxicityModel(coordinates[weights != 0], weights[weights != 0])


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct coordinates and values of a text's word, word pair and bias features."""
    words = _WORD.findall(text.decode(errors="replace").lower())
    hashes = np.fromiter(map(xxh3_64_intdigest, map(str.encode, words)), np.uint64)
    pair_hashes = [
        (hashes[:-distance] * _HASH_MULTIPLIER + hashes[distance:] + distance)
        * _HASH_MULTIPLIER
        for distance in _PAIR_DISTANCES
    ]
    indices = (np.concatenate([hashes, *pair_hashes]) >> 64 - _HASH_BITS).astype(
        np.int32
    )
    indices[len(words) :] += 1 << _HASH_BITS
    coordinates, counts = np.unique(indices, return_counts=True)
    values = np.sqrt(np.minimum(counts, _MAX_FEATURE_COUNT), dtype=np.float32)
    values[coordinates >= 1 << _HASH_BITS] *= _PAIR_FEATURE_VALUE
    return np.append(coordinates, np.int32(_BIAS_INDEX)), np.append(
        values, np.float32(1)
    )


def _train_round(
    sharded_df: DataFrame, num_shards: int, state: pa.Table, settings: FtrlSettings
) -> pa.Table:
    shard_states_df = (
        sharded_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _train_shard(shard, state, settings), _STATE_SCHEMA)
    )
    # Decimal sums are order-independent, which keeps training deterministic.
    totals = {name: F.sum(F.col(name).cast("decimal(20, 6)")) for name in ("z", "n")}
    means = [
        (total / num_shards).cast("double").alias(name)
        for name, total in totals.items()
    ]
    return (
        materialise(shard_states_df.groupBy("coordinate").agg(*means))
        .toArrow()
        .sort_by("coordinate")
    )


def _train_shard(shard: pa.Table, state: pa.Table, settings: FtrlSettings) -> pa.Table:
    shard = shard.sort_by("order")
    examples = [
        (*features(text.as_py()), y.as_py())
        for text, y in zip(shard["text"], shard["y"])
    ]
    z, n = (
        _to_dense(state["coordinate"].to_numpy(), state[name].to_numpy())
        for name in ("z", "n")
    )
    rng = np.random.default_rng([shard["order"][0].as_py() % 2**64, len(state)])
    for indices, values, y in examples * settings.passes:
        keep_mask = (rng.random(len(indices)) >= settings.dropout) | (
            indices == _BIAS_INDEX
        )
        indices = indices[keep_mask]
        values = values[keep_mask]
        z_before, n_before = z[indices], n[indices]
        weights = settings.weights(z_before, n_before)
        gradient = (
            (_sigmoid(weights @ values) - y)
            * (settings.toxic_weight if y else 1)
            * values
        )
        n[indices] = n_after = n_before + gradient**2
        sigma = (np.sqrt(n_after) - np.sqrt(n_before)) / settings.alpha
        z[indices] = z_before + gradient - sigma * weights
    # Prune the millions of coordinates far below the L1 threshold, resetting them for the next round.
    retained = np.flatnonzero((z > settings.l1 / 4) | (z < -settings.l1 / 4)).astype(
        np.int32
    )
    return pa.table({"coordinate": retained, "z": z[retained], "n": n[retained]})


def _to_dense(coordinates: np.ndarray, values: np.ndarray) -> np.ndarray:
    dense = np.zeros(_BIAS_INDEX + 1, np.float32)
    dense[coordinates] = values
    return dense


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
