"""Test embedding deduplication against all-pairs cosine similarity in double precision."""

from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kilocast.llm.embedding_dedup import (
    find_embedding_duplicates,
    estimate_cosines,
    quantise,
)
from tests.llm import corpus

SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 10**6), st.sampled_from([1, 2, 64, 1040, 3000]), st.floats(0, 4))
def test_cosine_estimates_are_within_error_bound(seed, dimension, sigma):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(30, dimension)) * rng.lognormal(
        0, sigma, (30, dimension)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    estimate, error_bound = estimate_cosines(quantise(vectors), quantise(vectors))
    assert (np.abs(estimate - unit_vectors @ unit_vectors.T) <= error_bound).all()


def test_matches_brute_force_across_blocks_and_tiles(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(400, 16))
    # One cluster holds a third of the rows, and the noise puts most of its pairs near the threshold.
    vectors = rng.normal(centroids[rng.integers(-200, 400, 3000).clip(0)], 0.17)
    vectors[:300] = vectors[300]
    labels = (rng.random(3000) < 0.1).astype(int)
    df = spark.createDataFrame(
        zip(range(3000), vectors.tolist(), labels.tolist()), SCHEMA
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(3000, dtype=bool)
    )
    components = corpus.connected_components(
        range(3000), np.argwhere(adjacency).tolist()
    )
    expected = Counter(
        (n, adjacency[n].sum(), min(components[n]), min(components[n]) == n)
        for n in range(3000)
    )
    for block_values in (5_000, 2_000_000):
        actual = find_embedding_duplicates(df, block_values=block_values).collect()
        assert corpus.to_multiset(actual, *RESULT_COLUMNS) == expected


def test_pairs_near_threshold_use_exact_similarity(spark):
    def make_unit_vector(cosine):
        return [cosine, (1 - cosine**2) ** 0.5]

    rows = [
        (1, make_unit_vector(1.0), 0),
        (2, make_unit_vector(0.98 + 1e-12), 0),
        (3, make_unit_vector(1.0), 1),
        (4, make_unit_vector(0.98 - 1e-12), 1),
    ]
    actual = find_embedding_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.vec_id: row.component_id for row in actual} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    singletons = [(100 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (1, [1.0, 1.0], None),
        (2, [1.0, 1.0], None),
        (3, [1.0, 1.0, 0.0], 0),
    ]
    duplicates = [
        (9, [1e300, 1e300], 0),
        (8, [1e-300, 1e-300], 0),
        (None, [2.0, 2.0], 0),
    ]
    duplicates += [(7, [1.0, 1.0], 0)] * 2
    df = corpus.with_clashing_columns(
        spark.createDataFrame(singletons + duplicates, SCHEMA)
    )
    actual = find_embedding_duplicates(df).collect()
    assert corpus.conflicting_columns_preserved(actual)
    assert corpus.to_multiset(actual, *RESULT_COLUMNS) == Counter(
        [(n, 0, n, True) for n, _, _ in singletons]
        + [(n, 4, 7, n == 7) for n, _, _ in duplicates]
    )


def test_transitively_similar_vectors_form_one_component(spark):
    rows = [
        (n, [float(np.cos(0.15 * n)), float(np.sin(0.15 * n))], 0) for n in range(6)
    ]
    assert sum(np.dot(a[1], b[1]) >= 0.98 for a, b in combinations(rows, 2)) == 5
    result_df = find_embedding_duplicates(
        spark.createDataFrame(rows, SCHEMA), block_values=2
    ).sort("vec_id")
    assert [(r.n_links, r.component_id) for r in result_df.collect()] == [
        (1, 0),
        *[(2, 0)] * 4,
        (1, 0),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_embedding_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
