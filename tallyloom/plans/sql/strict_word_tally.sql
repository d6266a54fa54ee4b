WITH lines AS (SELECT DISTINCT chunk_id, line_no, line FROM chunk_lines),
counts AS (
    SELECT chunk_id, batch_id,
        sum(len(regexp_extract_all(line, '[^\pZ\t-\r\x1c-\x1f\x85]+'))) AS words,
        CASE
            WHEN count(line_no) = 0 THEN 'empty chunk'
            WHEN count(line) < count(line_no) THEN 'null input'
        END AS fault
    FROM chunks LEFT JOIN lines USING (chunk_id)
    GROUP BY chunk_id, batch_id
)
SELECT batch_id, CASE WHEN count(fault) = 0 THEN 'ok' ELSE 'failed' END AS status,
    min(chunk_id) FILTER (fault IS NOT NULL) AS failed_chunk_id,
    arg_min(fault, chunk_id) FILTER (fault IS NOT NULL) AS error,
    CASE WHEN count(fault) = 0 THEN sum(words)::BIGINT END AS words
FROM counts
GROUP BY batch_id
