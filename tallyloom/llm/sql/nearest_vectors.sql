WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS quantized
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT
        queries.vec_id AS query_id,
        candidates.vec_id,
        CAST(list_inner_product(queries.quantized, candidates.quantized) AS BIGINT) AS score
    FROM vectors AS queries
    JOIN vectors AS candidates ON candidates.vec_id <> queries.vec_id
    WHERE queries.vec_id % 50 = 0
)
SELECT
    query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
