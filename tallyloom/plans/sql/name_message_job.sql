WITH names AS (SELECT run_id, first_name || ' ' || last_name AS full_name FROM name_requests)
SELECT run_id, full_name, length(full_name) AS name_length,
    '''' || full_name || ''' has ' || length(full_name) || ' characters' AS message
FROM names
