WITH openings AS (
    SELECT run_id, 'brief' AS stage,
        'In two sentences, why do ' || topic || ' belong on a workflow engine?' AS prompt
    FROM agent_requests
    WHERE entry = 'brief'
    UNION ALL
    SELECT run_id, 'plan',
        'List exactly ' || coalesce(n, 3) || ' short research sub-topics for: ' || question
            || '. Reply as a JSON array of strings, nothing else.'
    FROM agent_requests
    WHERE entry = 'research'
)
SELECT sha256(prompt) AS prompt_sha256, stage, prompt, count(*) AS requests,
    min(run_id) AS first_run_id
FROM openings
WHERE prompt IS NOT NULL
GROUP BY stage, prompt
