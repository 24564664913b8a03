"""DuckDB reference queries for the embedding plans, using brute-force pairwise comparison."""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other USING (label)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.98
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT links.vec_id, reached FROM reachable JOIN links ON links.partner = reachable.vec_id
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(reached) AS component_id,
    min(reached) = vec_id AS kept
FROM reachable
GROUP BY vec_id
"""

HAMMING_NEIGHBOURS = """
WITH signs AS (
    SELECT vec_id, [coalesce(x > 0 AND NOT isnan(x), false) FOR x IN embedding] AS bits
    FROM embeddings
    WHERE embedding IS NOT NULL
), distances AS (
    SELECT query.vec_id AS query_id, found.vec_id,
        list_sum([(pair[1] <> pair[2])::INT FOR pair IN list_zip(query.bits, found.bits)])::INT
            AS distance
    FROM signs AS query, signs AS found
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank,
    vec_id, distance
FROM distances
QUALIFY rank <= 10
"""
