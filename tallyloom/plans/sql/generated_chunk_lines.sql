WITH sized AS (
    SELECT run_id, unnest(range(coalesce(num_chunks, 4))) AS chunk_no, 10 AS size FROM text_runs
    UNION ALL
    SELECT run_id, coalesce(num_chunks, 4), coalesce(heavy_lines, 1000) FROM text_runs
),
numbered AS (SELECT run_id, chunk_no, unnest(range(size)) AS line_no FROM sized)
SELECT *, upper('chunk ' || chunk_no || ', line ' || line_no || ': hello from worker ✨') AS line
FROM numbered
