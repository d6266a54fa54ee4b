WITH lines AS (SELECT DISTINCT chunk_id, line_no, line FROM chunk_lines WHERE line IS NOT NULL),
inputs AS (SELECT chunk_id, list(line ORDER BY line_no) AS input FROM lines GROUP BY chunk_id),
outcomes AS (
    SELECT submitted_at::DATE AS run_date,
        CASE
            WHEN input IS NULL THEN 'failed'
            WHEN row_number() OVER same_result > 1 THEN 'hit'
            WHEN row_number() OVER same_input > 1 THEN 'code'
            ELSE 'input'
        END AS outcome
    FROM chunks LEFT JOIN inputs USING (chunk_id)
    WINDOW same_result AS (PARTITION BY input, code_version ORDER BY submitted_at, chunk_id),
        same_input AS (PARTITION BY input ORDER BY submitted_at, chunk_id)
),
days AS (
    SELECT run_date, count(*) FILTER (outcome = 'hit') AS hits,
        count(*) FILTER (outcome = 'code') AS code_misses,
        count(*) FILTER (outcome = 'input') AS input_misses,
        count(*) FILTER (outcome = 'failed') AS failed
    FROM outcomes
    GROUP BY run_date
)
SELECT *, (sum(code_misses + input_misses) OVER (ORDER BY run_date))::BIGINT AS stored_results
FROM days
