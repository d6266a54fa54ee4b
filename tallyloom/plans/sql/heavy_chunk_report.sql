WITH lines AS (SELECT DISTINCT chunk_id, line_no, line FROM chunk_lines WHERE line IS NOT NULL),
sizes AS (
    SELECT chunk_id, batch_id, count(line) AS lines,
        sum(len(regexp_extract_all(line, '[^\pZ\t-\r\x1c-\x1f\x85]+')))::BIGINT AS words,
        sum(strlen(line))::BIGINT AS byte_count
    FROM chunks LEFT JOIN lines USING (chunk_id)
    GROUP BY chunk_id, batch_id
)
SELECT *, sizes.lines / sum(sizes.lines) OVER () AS line_share,
    row_number() OVER (ORDER BY sizes.lines DESC, chunk_id) AS size_rank
FROM sizes
QUALIFY sizes.lines * count(*) OVER () > 5 * sum(sizes.lines) OVER ()
