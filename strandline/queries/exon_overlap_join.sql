WITH spans AS (
    SELECT rec_id, rname AS contig, pos - 1 AS span_start,
           pos - 1 + list_sum(regexp_extract_all(cigar, '(\d{1,9})[MD]', 1)::BIGINT[])::BIGINT AS span_end
    FROM alignments
    WHERE flag & 4 = 0 AND rname != '*' AND pos > 0 AND contains(cigar, 'M')
      AND regexp_full_match(cigar, '(\d+H)?(\d+S)?(\d+[MID])+(\d+S)?(\d+H)?')
      AND list_min(regexp_extract_all(cigar, '\d+')::DOUBLE[]) >= 1
      AND list_max(regexp_extract_all(cigar, '\d+')::DOUBLE[]) <= 1e8
), exons AS (
    SELECT DISTINCT contig, exon_start, exon_end, coalesce(gene, '.') AS gene FROM gene_exons
)
SELECT rec_id, contig, exon_start, exon_end, gene,
       least(span_end, exon_end) - greatest(span_start, exon_start) AS overlap,
       exon_start <= span_start AND span_end <= exon_end AS contained
FROM spans JOIN exons USING (contig) WHERE overlap > 0
