WITH contigs AS (
    SELECT contig, upper(string_agg(bases, '' ORDER BY tile_start)) AS bases FROM ref_tiles GROUP BY contig
), cut AS (
    SELECT contig, exon_start, exon_end, length(bases) AS contig_len,
           nullif(bases[exon_start + 1 : least(exon_end, length(bases))], '') AS seq
    FROM (SELECT DISTINCT contig, exon_start, exon_end FROM gene_exons) LEFT JOIN contigs USING (contig)
)
SELECT contig, exon_start, exon_end,
       CASE WHEN contig_len IS NULL THEN 'unknown_contig' WHEN seq IS NULL THEN 'empty'
            WHEN exon_end > contig_len THEN 'clipped' ELSE 'ok' END AS status,
       seq, reverse(translate(seq, 'ATCGRYKMBVDH', 'TAGCYRMKVBHD')) AS rev_seq,
       length(regexp_replace(seq, '[ACGT]', '', 'g')) AS n_ambiguous
FROM cut
