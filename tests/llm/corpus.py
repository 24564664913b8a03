"""Synthetic documents and pure-Python reference implementations for the corpus tests."""

import random
from collections import Counter

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "key",
        "node",
        "count",
        "start",
        "end",
        "version",
        "row",
        "rows",
        "digest",
        "hash",
    ),
    *(
        "_key",
        "_Match",
        "_salt",
        "_place",
        "_piece",
        "_order",
        "_copy",
        "_other_key",
        "with.dot",
    ),
)


def words(seed, num_words):
    """Generate random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=7))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    return " ".join(words(seed, num_words))


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from strings, ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(rows_with_source, DOCUMENT_SCHEMA).repartition(
        partitions
    )


def with_clashing_columns(table):
    return table.selectExpr(
        "*", *(f"map('mine', 7) AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def conflicting_columns_preserved(rows):
    return all(row[name] == {"mine": 7} for row in rows for name in CONFLICTING_COLUMNS)


def to_multiset(rows, *columns):
    """Return the selected columns of ``rows`` as a multiset of tuples."""
    return Counter(tuple(row[column] for column in columns) for row in rows)


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components
