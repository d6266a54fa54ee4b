WITH vectors AS (
    SELECT vec_id, label, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS quantized
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT
        anchors.vec_id AS anchor_id,
        others.vec_id,
        others.label = anchors.label AS same_label,
        CAST(list_inner_product(anchors.quantized, others.quantized) AS BIGINT) AS score
    FROM vectors AS anchors
    JOIN vectors AS others ON others.vec_id <> anchors.vec_id
    WHERE anchors.vec_id % 100 = 0
),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score
    FROM scores
    WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT
    anchor_id,
    positive_id,
    CAST(row_number() OVER own AS INTEGER) AS rank,
    vec_id AS negative_id,
    positive_score,
    score AS negative_score
FROM positives
JOIN scores USING (anchor_id)
WHERE NOT same_label AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score
WINDOW own AS (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
