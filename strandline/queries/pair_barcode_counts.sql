WITH coded AS (
    SELECT run_id, frag_id, mate, length(seq) > barcode_len AS long_enough,
           upper(regexp_replace(seq[:barcode_len], '[^ACGTacgt]', 'N', 'g')) AS barcode,
           length(qual) = length(seq)
               AND unicode(list_min(string_split(qual[:barcode_len], ''))) - qual_offset < 13 AS is_poor
    FROM seq_reads JOIN seq_runs USING (run_id) WHERE barcode_len > 0
), fragments AS (
    SELECT run_id, string_agg(barcode, '' ORDER BY mate) AS barcode, bool_or(is_poor) AS is_poor
    FROM coded GROUP BY run_id, frag_id HAVING bool_and(long_enough)
)
SELECT run_id, barcode, count(*) AS n_fragments, count(*) FILTER (is_poor) AS n_low_quality,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM fragments GROUP BY run_id, barcode
