WITH replies AS (
    SELECT prompt_sha256, arg_min(reply, call_id) AS answer
    FROM model_calls
    WHERE reply IS NOT NULL
    GROUP BY prompt_sha256
)
SELECT run_id, topic,
    CASE WHEN topic IS NULL THEN 'bad_input' WHEN answer IS NULL THEN 'no_reply' ELSE 'ok' END
        AS status,
    answer
FROM agent_requests
LEFT JOIN replies ON prompt_sha256
    = sha256('In two sentences, why do ' || topic || ' belong on a workflow engine?')
WHERE entry = 'brief'
