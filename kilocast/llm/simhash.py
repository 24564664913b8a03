"""Near-duplicate text detection using SimHash fingerprints and pigeonhole blocking.

Each fingerprint is split into ``d + 3`` blocks. Two fingerprints within Hamming distance ``d``
match on at least three blocks, so joining on every combination of three finds all candidate pairs,
which are then verified by exact distance. Buckets too large for that self-join are subdivided in
the same way, using the bits that are not yet part of the join key.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kilocast.llm.components import add_component_ids
from kilocast.llm.frames import (
    document_key,
    deduplicate_by_key,
    alias_columns,
    materialise,
    union_all,
    encode_utf8,
    join_lookup,
)
from kilocast.operators.skew import join_lookup_table
from kilocast.storage.scratch import literal_table

_BITS = 64
_SHINGLE_SEED = 42
_BLOCKS_PER_KEY = 3


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a text's SimHash as a signed long: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words
    forms a single shingle. Tied bits are 0, and a null or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(encode_utf8(text))


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return only the id, ``fingerprint`` and ``component_id`` of each input row.

    Texts are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null and blank texts match each
    other. Rows that share an id are each matched on their own text. Rows with a null id are
    matched normally, but ``component_id`` is null only if every id in the component is null.
    Empty input returns an empty result.
    """
    fingerprints_df = materialise(
        docs.select(
            F.col(id_column).alias("id"),
            simhash_fingerprint(text_column, shingle_words).alias("node"),
        )
    )
    clustered_df = join_lookup(
        fingerprints_df,
        _cluster_fingerprints(fingerprints_df, max_distance),
        {"node": F.col("node")},
        lambda match: {"component_id": match["component_id"]},
        salt_by=F.col("id"),
    )
    return clustered_df.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_simhash_duplicates`` component.

    The row with the smallest id is kept, with null ids sorted last. Ties on id are broken by a hash
    of the text, and only one copy of a duplicate row is kept.
    """
    keys = document_key(id_column, text_column)
    sort_key = F.struct(
        F.col(id_column).isNull().alias("unnamed"), *alias_columns(keys)
    )
    fingerprints_df = docs.select(
        sort_key.alias("id"),
        simhash_fingerprint(text_column, shingle_words).alias("node"),
    )
    canonical_df = _cluster_fingerprints(fingerprints_df, max_distance).filter(
        F.col("first_id") == F.col("component_id")
    )
    return deduplicate_by_key(docs, canonical_df.select("first_id.*"), keys)


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int, bucket_rows: int = 256
) -> DataFrame:
    """Find all pairs of the distinct longs in ``node`` within Hamming distance ``max_distance``.

    A pair is returned once per shared bucket. Buckets larger than both ``bucket_rows`` and
    ``2**max_distance`` are subdivided before the self-join.
    """
    if not 0 <= max_distance <= _BITS - _BLOCKS_PER_KEY:
        raise ValueError(f"max_distance must be from 0 to {_BITS - _BLOCKS_PER_KEY}")
    # A bucket above this size has more than max_distance unmasked bits, so it can always be split.
    is_oversized = F.col("count") > max(bucket_rows, 2**max_distance)
    masks = F.array(
        *(F.lit(m).cast("long") for m in _refine_mask(0, max_distance, _BLOCKS_PER_KEY))
    )
    entries_df = fingerprints_df.select("node", F.explode(masks).alias("mask"))
    pair_dfs = []
    while True:
        entries_df = entries_df.withColumn(
            "blocks", F.col("node").bitwiseAND(F.col("mask"))
        )
        bucket_sizes_df = (
            entries_df.groupBy("mask", "blocks").count().filter("count > 1")
        )
        candidates_df = materialise(
            entries_df.join(bucket_sizes_df, ["mask", "blocks"])
        )
        pair_dfs.append(
            _verify_candidate_pairs(candidates_df.filter(~is_oversized), max_distance)
        )
        masks_to_refine = (
            candidates_df.filter(is_oversized).agg(F.collect_set("mask")).first()[0]
        )
        if not masks_to_refine:
            return union_all(pair_dfs)
        refinements = [
            (mask, refined)
            for mask in masks_to_refine
            for refined in _refine_mask(mask, max_distance, 1)
        ]
        refinements_df = literal_table(
            candidates_df.sparkSession, refinements, "mask long, finer long"
        )
        entries_df = join_lookup_table(
            candidates_df.filter(is_oversized),
            refinements_df,
            ["mask"],
            "inner",
            len(refinements),
        )
        entries_df = entries_df.select("node", F.col("finer").alias("mask")).distinct()


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    nodes_df = materialise(
        fingerprints_df.groupBy("node").agg(F.min("id").alias("first_id"))
    )
    return add_component_ids(
        nodes_df, find_near_duplicate_pairs(nodes_df, max_distance)
    )


def _verify_candidate_pairs(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    right_df = candidates_df.select("mask", "blocks", F.col("node").alias("other"))
    distance = F.bit_count(F.col("node").bitwiseXOR(F.col("other")))
    is_match = (F.col("node") > F.col("other")) & (distance <= max_distance)
    return (
        candidates_df.join(right_df, ["mask", "blocks"])
        .filter(is_match)
        .select("node", "other")
    )


def _refine_mask(mask: int, max_distance: int, matching_blocks: int) -> list[int]:
    """Return wider masks such that near-duplicates that match on ``mask`` match on at least one."""
    bit_values = [1 << bit for bit in range(_BITS - 1)] + [-(1 << (_BITS - 1))]
    unmasked_bits = [value for value in bit_values if not mask & value]
    num_blocks = max_distance + matching_blocks
    blocks = [sum(unmasked_bits[block::num_blocks]) for block in range(num_blocks)]
    return [mask + sum(selected) for selected in combinations(blocks, matching_blocks)]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
