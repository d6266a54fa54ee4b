WITH counted AS (
    SELECT DISTINCT chunk_id, line_no,
        len(regexp_extract_all(line, '[^\pZ\t-\r\x1c-\x1f\x85]+')) AS found
    FROM chunk_lines
)
SELECT chunk_id, line_no, nullif(found, 0) AS words,
    CASE WHEN found IS NULL THEN 'null input' WHEN found = 0 THEN 'no words' END AS error,
    CASE WHEN found IS NULL THEN 0 WHEN found = 0 THEN 3 ELSE 1 END::BIGINT AS attempts
FROM counted
