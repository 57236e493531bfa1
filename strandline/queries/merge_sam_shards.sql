WITH marked AS (
    SELECT *, min(shard_no) OVER (PARTITION BY job_id) AS first_shard FROM sam_lines
)
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY shard_no, line_no) - 1 AS out_line_no, shard_no,
       regexp_replace(line, '\r$', '') AS line
FROM marked WHERE shard_no = first_shard OR marked.line NOT LIKE '@%'
