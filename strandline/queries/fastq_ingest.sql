WITH lines AS (
    SELECT run_id, chunk_no, mate, line_no, regexp_replace(line, '\r$', '') AS line FROM fastq_lines
), framed AS (
    SELECT run_id, chunk_no, mate, line_no // 4 AS record_no, count(DISTINCT line_no) AS n_lines,
           max(line) FILTER (line_no % 4 = 0) AS header, max(line) FILTER (line_no % 4 = 1) AS bases,
           max(line) FILTER (line_no % 4 = 2) AS plus, max(line) FILTER (line_no % 4 = 3) AS qualities
    FROM lines GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN n_lines < 4 THEN 'incomplete'
                   WHEN header NOT LIKE '@%' THEN 'bad_header'
                   WHEN plus NOT LIKE '+%' THEN 'bad_plus'
                   WHEN length(bases) != length(qualities) THEN 'length_mismatch' ELSE 'ok' END AS status
    FROM framed
)
SELECT run_id, chunk_no, mate, record_no, status,
       if(status = 'ok', regexp_replace(regexp_extract(header, '^@([^ \t]*)', 1), '(.)/\d$', '\1'), NULL) AS read_name,
       if(status = 'ok', nullif(regexp_extract(header, '[ \t](.*)', 1), ''), NULL) AS remark,
       if(status = 'ok', bases, NULL) AS seq,
       if(status = 'ok', qualities, NULL) AS qual
FROM judged
