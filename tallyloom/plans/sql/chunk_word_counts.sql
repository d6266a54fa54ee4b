WITH lines AS (SELECT DISTINCT chunk_id, line_no, line FROM chunk_lines WHERE line IS NOT NULL),
sizes AS (
    SELECT chunk_id, batch_id, count(line) AS lines,
        sum(len(regexp_extract_all(line, '[^\pZ\t-\r\x1c-\x1f\x85]+')))::BIGINT AS words
    FROM chunks LEFT JOIN lines USING (chunk_id)
    GROUP BY chunk_id, batch_id
)
SELECT chunk_id, sizes.lines, words, CASE WHEN sizes.lines = 0 THEN 'empty chunk' END AS error
FROM sizes
