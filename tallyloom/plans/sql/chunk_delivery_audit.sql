WITH audit AS (
    SELECT chunk_id, batch_id, count(DISTINCT line_no) AS lines,
        count(DISTINCT line_no) FILTER (line IS NULL) AS null_lines,
        count(line_no) - count(DISTINCT line_no) AS repeated_rows,
        greatest(max(line_no) + 1, 0) - count(DISTINCT line_no) FILTER (line_no >= 0)
            AS missing_lines
    FROM chunks FULL JOIN chunk_lines USING (chunk_id)
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN batch_id IS NULL THEN 'unlisted'
        WHEN lines = 0 THEN 'empty'
        WHEN missing_lines > 0 THEN 'gaps'
        WHEN null_lines > 0 THEN 'null_lines'
        ELSE 'ok'
    END AS status
FROM audit
