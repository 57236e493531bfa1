WITH kinds AS (
    SELECT contig, contig_id, contig_len, sum(length(regexp_replace(bases, '[ACGTacgt]', '', 'g'))) AS n_ambiguous,
           CASE WHEN starts_with(contig, 'HLA-') THEN 'allele' WHEN contains(contig, '_alt') THEN 'alt'
                WHEN ends_with(contig, '_decoy') THEN 'decoy' ELSE 'primary' END AS kind
    FROM ref_contigs JOIN ref_tiles USING (contig) GROUP BY ALL
), offered AS (
    SELECT *, unnest(['primary', 'with_alt', 'with_decoy', 'full']) AS set_name FROM kinds
)
SELECT set_name, contig, kind, row_number() OVER in_set - 1 AS contig_no,
       (sum(contig_len) OVER in_set - contig_len)::BIGINT AS base_offset, n_ambiguous::BIGINT AS n_ambiguous,
       contig IN (SELECT alt_contig FROM alt_placements) AS is_alt
FROM offered WHERE kind = 'primary' OR set_name IN ('full', 'with_' || kind)
WINDOW in_set AS (PARTITION BY set_name ORDER BY contig_id)
