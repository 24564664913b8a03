"""Test SimHash deduplication against bit-by-bit reference fingerprints and all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from kilocast.llm import plans
from kilocast.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_simhash_duplicates,
)
from kilocast.sources.tables import read_table
from tests.llm import corpus

LONG_TEXT = corpus.generate_text(1, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\x0b\n"),
    (4, "One"),
    (5, "one\x0c"),
    (6, "É two"),
    (7, "é two"),
    (8, "a tie of bits"),
    (9, LONG_TEXT),
    (10, LONG_TEXT + " more"),
    (11, "a repeated row"),
    (11, "a repeated row"),
    (11, "another text under that id"),
    (None, "ONE"),
    (None, "a text without any id"),
]


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 2
    ]
    components = corpus.connected_components(fingerprints, edges)

    def get_min_doc_id(fingerprint):
        return min(
            (
                n
                for n, fp in doc_fingerprints
                if fp in components[fingerprint] and n is not None
            ),
            default=None,
        )

    return Counter(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_edge_case_groups_match_brute_force(spark):
    docs_df = corpus.with_clashing_columns(
        corpus.create_documents_df(spark, EDGE_CASE_ROWS)
    )
    actual = find_simhash_duplicates(docs_df).collect()
    assert Counter(
        (n, fingerprint % 2**64, group) for n, fingerprint, group in actual
    ) == reference_groups(EDGE_CASE_ROWS)


def test_plan_matches_reference_on_sample_documents(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (n, f"{fingerprint:016x}", group)
        for n, fingerprint, group in reference_groups(rows)
    ]
    assert (
        sorted(map(tuple, plans.simhash_duplicates(spark, small_dir).collect()))
        == expected
    )
    assert any(n != group for n, _, group in expected)


@pytest.mark.parametrize("distance", [1, 3])
def test_finds_all_pairs_in_oversized_buckets(spark, distance):
    rng = random.Random(distance)
    bits = [0, 4, 6, 12, 24, 36, 48, 60, 62, 63]
    masks = {
        sum(1 << bit for bit in rng.sample(bits, rng.randrange(6))) for _ in range(150)
    }
    nodes = sorted((mask ^ 0x5A5A_1234_9876_F00F) - 2**63 for mask in masks)
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    actual = (
        find_near_duplicate_pairs(nodes_df, distance, bucket_rows=40)
        .distinct()
        .collect()
    )
    assert {(low, high) for high, low in actual} == {
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }


def test_keeps_exactly_one_row_per_group(spark):
    docs_df = corpus.with_clashing_columns(
        corpus.create_documents_df(spark, EDGE_CASE_ROWS)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert (
        deduplicated_df.columns == docs_df.columns
        and corpus.conflicting_columns_preserved(rows)
    )
    assert Counter(row.doc_id for row in rows) == Counter(
        [1, 4, 6, 7, 8, 9, 11, 11, None]
    )


def test_empty_input_returns_no_groups(spark):
    empty_df = corpus.create_documents_df(spark, [])
    assert (
        find_simhash_duplicates(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )
