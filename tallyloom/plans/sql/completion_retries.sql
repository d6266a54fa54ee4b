WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY prompt_sha256 ORDER BY call_id) AS attempts,
        coalesce(latency_ms > 300000, false) AS slow,
        reply IS NOT NULL AND NOT slow AS ok
    FROM (SELECT DISTINCT * FROM model_calls)
)
SELECT prompt_sha256,
    CASE WHEN ok THEN 'ok' WHEN attempts = 3 THEN 'failed' ELSE 'pending' END AS status,
    attempts, call_id, CASE WHEN ok THEN reply END AS reply,
    CASE WHEN slow THEN 'timeout' WHEN NOT ok THEN failure END AS error
FROM numbered
WHERE attempts <= 3
QUALIFY row_number() OVER (
    PARTITION BY prompt_sha256 ORDER BY CASE WHEN ok THEN attempts END NULLS LAST, attempts DESC
) = 1
