"""Test source mixing against hand-computed targets, and that sampling is balanced and unbiased."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kilocast.llm import plans
from kilocast.llm.mixing import (
    run_flight_phase,
    mix_sources,
    repeat_rows,
    assign_cyclic_weights,
)
from tests.llm import corpus

WEIGHTS_SCHEMA = "source string, weight double"


def group_by_source(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


def assert_balanced(rows):
    """Assert that each source's sampled word and document counts are close to their targets.

    Word counts may be off by half the longest document, and document counts by less than two.
    """
    for docs in group_by_source(rows).values():
        target, source_size = docs[0].target, sum(doc.size for doc in docs)
        assert {doc.source_size for doc in docs} == {source_size}
        assert (
            abs(sum(d.size * d.copies for d in docs) - target)
            <= max(d.size for d in docs) / 2
        )
        assert (
            abs(sum(doc.copies for doc in docs) - len(docs) * target / source_size) < 2
        )
        assert all(abs(doc.copies - target / source_size) < 1 for doc in docs)


@pytest.mark.parametrize(
    "sizes", [[0, 0, 0, 7, 7, 7, 7, 7, 30, 50, 100, 2000], [7] * 12]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    rng = np.random.default_rng(0)
    initial_probs = rng.random(12)
    row_counts = np.array([1.0, 1, 2, 5] * 3)
    word_counts = row_counts * sizes
    outcomes = np.tile(initial_probs, (3000, 1))
    for probs in outcomes:
        run_flight_phase(probs, row_counts, np.array(sizes), rng)
    assert (np.count_nonzero(outcomes % 1, axis=1) <= 2).all()
    assert outcomes @ row_counts == pytest.approx(initial_probs @ row_counts)
    assert outcomes @ word_counts == pytest.approx(initial_probs @ word_counts)
    assert outcomes.mean(axis=0) == pytest.approx(initial_probs, abs=0.035)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, as_if_huge):
    sources = ["", "B", "a", *(f"n{n:03}" for n in range(200)), "\uffff", "😀", None]
    docs_df = corpus.create_documents_df(
        spark, [(n, "x", source) for n, source in enumerate(sources[::-1] * 2)]
    )
    actual = assign_cyclic_weights(docs_df, (5, 2, 1)).collect()
    assert Counter(map(tuple, actual)) == Counter(zip(sources, [5, 2, 1] * 100))


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Of 1000 words, source a would get 500 but is capped at 30; b's 388 is then capped at 300.
    sizes = {"a": 10, "b": 100, "c": 400, "d": 440, "unlisted": 50}
    rows = [
        (n, "w " * 10, source)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    docs_df = corpus.create_documents_df(spark, rows)
    weights_df = spark.createDataFrame(
        [("a", 5.0), ("b", 2.0), ("c", 1.0), ("d", 2.0)], WEIGHTS_SCHEMA
    )
    actual = mix_sources(docs_df, weights_df).collect()
    assert {row.source: row.target for row in actual} == pytest.approx(
        {"a": 30, "b": 300, "c": 670 / 3, "d": 1340 / 3, "unlisted": 0}
    )
    assert_balanced(actual)


def test_skewed_source_is_balanced_across_cells_and_deterministic(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), rng.choice("aaaabc"))
        for n in range(900)
    ]

    def collect_mixture(partitions, seed):
        docs_df = corpus.create_documents_df(spark, rows, partitions)
        weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
        return (
            mix_sources(docs_df, weights_df, cell_rows=20, seed=seed)
            .sort("doc_id")
            .collect()
        )

    actual = collect_mixture(2, seed=0)
    assert_balanced(actual)
    assert actual == collect_mixture(7, seed=0) and actual != collect_mixture(2, seed=1)


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "blank"), (2, " \x0b", "blank"), (3, "long " * 200_000, "one")]
    rows += [(4, "a b c", None), (4, "a b c", None), (None, "d", None), (5, "", None)]
    docs_df = corpus.with_clashing_columns(corpus.create_documents_df(spark, rows))
    mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    actual = mixed_df.collect()
    assert corpus.conflicting_columns_preserved(actual)
    assert corpus.to_multiset(actual, "doc_id", "size", "target", "copies") == Counter(
        [
            (1, 0, 0, 0),
            (2, 0, 0, 0),
            (3, 200_000, 199_990, 1),
            (None, 1, 15, 3),
            (5, 0, 15, 3),
        ]
        + [(4, 2, 15, 3)] * 2
    )
    repeated = repeat_rows(mixed_df).select("doc_id").collect()
    assert Counter(n for (n,) in repeated) == {3: 1, 4: 6, 5: 3, None: 3}


def test_empty_input_returns_empty_mixture(spark):
    docs_df = corpus.create_documents_df(spark, [])
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,))).collect() == []


def test_plan_allocates_full_word_budget_on_sample_documents(spark, medium_dir):
    actual = plans.source_mixture(spark, medium_dir).collect()
    assert_balanced(actual)
    targets = [docs[0].target for docs in group_by_source(actual).values()]
    assert sum(targets) == pytest.approx(sum(row.size for row in actual))
    sampled_words = [
        sum(doc.taken for doc in docs) for docs in group_by_source(actual).values()
    ]
    assert sampled_words == pytest.approx(targets, rel=0.01)
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in actual)
