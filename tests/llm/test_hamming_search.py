"""Test Hamming nearest-neighbour search against a brute-force sort of all distances."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kilocast.llm.hamming_search import find_nearest_neighbours, search, binarise_vector
from tests.llm import corpus

SCHEMA = "vec_id long, code binary"


def reference_neighbours(queries, rows, k):
    def hamming_distance(left, right):
        return (
            int.from_bytes(left, "little") ^ int.from_bytes(right, "little")
        ).bit_count()

    expected = Counter()
    for query_id, query_code in {query for query in queries if query[1] is not None}:
        ranked = sorted(
            (hamming_distance(query_code, c), n is None, n)
            for n, c in rows
            if c is not None
        )
        expected.update(
            (query_id, rank, n, d) for rank, (d, _, n) in enumerate(ranked[:k], 1)
        )
    return expected


def collect_neighbours(spark, queries, rows, k, **options):
    dfs = (spark.createDataFrame(data, SCHEMA) for data in (queries, rows))
    neighbours_df = find_nearest_neighbours(
        *map(corpus.with_clashing_columns, dfs), k, **options
    )
    return Counter(map(tuple, neighbours_df.collect()))


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 999),
    st.integers(0, 300),
    st.integers(1, 11),
    st.integers(1, 12),
    st.data(),
)
def test_single_shard_search_returns_top_k_within_radius(
    seed, num_codes, code_bytes, k, data
):
    rng = np.random.default_rng(seed)
    codes, queries = (
        np.packbits(rng.random((n, 8 * code_bytes)) < 0.2, axis=1)
        for n in (num_codes, 7)
    )
    radius = data.draw(st.integers(0, 8 * code_bytes))
    distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    assert list(zip(*search(codes, queries, k, radius))) == [
        (query_index, code_index, row[code_index])
        for query_index, row in enumerate(distances)
        for code_index in np.argsort(row, kind="stable")[:k]
        if row[code_index] <= radius
    ]


def test_sharded_search_is_exact_with_duplicates_and_distant_queries(spark):
    rng = random.Random(0)
    sparse_codes = [
        (rng.getrandbits(32) & rng.getrandbits(32)).to_bytes(4, "big")
        for _ in range(800)
    ]
    rows = list(enumerate(rng.sample(sparse_codes + [sparse_codes[0]] * 400, 1200)))
    queries = rows[::20] + [(5000, b"\xff" * 4), (5001, sparse_codes[0])]
    assert collect_neighbours(
        spark, queries, rows, 5, task_rows=50
    ) == reference_neighbours(queries, rows, 5)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, b""),
        (3, b"\0\0"),
        (None, b"\0"),
        (4, b"\x0f"),
        (4, b"\x0f"),
    ]
    for k in (2, 10):
        assert collect_neighbours(spark, rows, rows, k) == reference_neighbours(
            rows, rows, k
        )
    assert not collect_neighbours(spark, [], rows, 3) and not collect_neighbours(
        spark, rows, [], 3
    )


def test_binarise_vector_sets_bit_for_each_positive_component(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 3.0],),
        ([],),
        (None,),
    ]
    codes_df = (
        spark.createDataFrame(vectors, "v array<float>")
        .coalesce(1)
        .select(binarise_vector("v"))
    )
    assert [code for (code,) in codes_df.collect()] == [
        bytes([0b10000100, 0b10000000]),
        b"",
        None,
    ]
