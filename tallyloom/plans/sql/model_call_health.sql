WITH marked AS (
    SELECT *, coalesce(input_tokens, 0)::BIGINT + coalesce(output_tokens, 0) AS spent,
        count(reply) OVER (
            PARTITION BY prompt_sha256 ORDER BY call_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) > 0 AS avoidable
    FROM (SELECT DISTINCT * FROM model_calls)
)
SELECT started_at::DATE AS call_date, model_name, count(*) AS calls,
    count(*) FILTER (reply IS NULL) AS failed_calls,
    count(*) FILTER (latency_ms > 300000) AS slow_calls,
    count(*) FILTER (avoidable) AS avoidable_calls,
    sum(spent)::BIGINT AS tokens,
    coalesce(sum(spent) FILTER (avoidable), 0)::BIGINT AS avoidable_tokens
FROM marked
GROUP BY call_date, model_name
