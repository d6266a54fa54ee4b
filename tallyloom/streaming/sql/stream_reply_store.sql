SELECT prompt_sha256, call_id, model_name, reply
FROM model_calls
WHERE reply IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prompt_sha256 ORDER BY call_id) = 1
