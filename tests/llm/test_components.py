"""Test connected components against a reference graph search, with edges spread over many tasks."""

import random

from kilocast.llm.components import add_component_ids
from kilocast.session import configured
from tests.llm.corpus import connected_components


def test_assigns_min_id_to_chain_star_and_random_components(spark, as_if_huge):
    rng = random.Random(1)
    shuffled = rng.sample(range(-150, 0), 150)
    edges = [
        *zip(range(100), range(1, 101)),
        *zip(shuffled, shuffled[1:]),
        *((700, leaf) for leaf in range(400, 700)),
        *((rng.randrange(800, 1000), rng.randrange(800, 1000)) for _ in range(150)),
        (5, 4),
        (2000, 2000),
    ]
    nodes = sorted({node for edge in edges for node in edge} | {3000})
    first_id_by_node = dict(zip(nodes, rng.sample(range(10_000), len(nodes))))

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = add_component_ids(
            spark.createDataFrame(first_id_by_node.items(), "node long, first_id long"),
            spark.createDataFrame(edges, "one long, other long"),
        ).collect()

    components = connected_components(nodes, edges)
    assert {row.node: row.component_id for row in actual} == {
        node: min(first_id_by_node[member] for member in components[node])
        for node in nodes
    }
    assert len(actual) == len(nodes)
