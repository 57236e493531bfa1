SELECT rec_id, run_id,
       row_number() OVER (
           PARTITION BY run_id
           ORDER BY qname, CASE WHEN flag & 64 > 0 THEN 1 WHEN flag & 128 > 0 THEN 2 ELSE 0 END, flag & 2304 > 0, rec_id
       ) - 1 AS sort_no
FROM alignments
