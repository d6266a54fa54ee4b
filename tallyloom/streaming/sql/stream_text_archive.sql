SELECT batch_id, count(DISTINCT chunk_id) AS chunks_seen,
    sum(len(string_split(line, chr(10))))::BIGINT AS lines,
    sum(len(regexp_extract_all(line, '[^\pZ\t-\r\x1c-\x1f\x85]+')))::BIGINT AS words
FROM (SELECT DISTINCT * FROM chunk_lines WHERE line IS NOT NULL) JOIN chunks USING (chunk_id)
GROUP BY batch_id
