WITH named AS (
    SELECT *, if(rnext = '=', rname, rnext) AS mate_rname FROM alignments
), storable AS (
    SELECT *,
           list_filter(tags, lambda tag: tag LIKE 'NM:_:%')[1] AS nm_tag,
           list_filter(tags, lambda tag: tag LIKE 'pa:_:%')[1] AS pa_tag,
           list_filter(tags, lambda tag: tag LIKE 'XA:_:%')[1] AS xa_tag
    FROM named
    WHERE regexp_full_match(qname, '[!-~]{1,254}')
      AND flag BETWEEN 0 AND 65535 AND mapq BETWEEN 0 AND 255
      AND pos BETWEEN 0 AND 2147483647 AND pnext BETWEEN 0 AND 2147483647 AND tlen BETWEEN -2147483648 AND 2147483647
      AND (rname = '*' OR rname IN (SELECT contig FROM ref_contigs))
      AND (mate_rname = '*' OR mate_rname IN (SELECT contig FROM ref_contigs))
      AND (cigar = '*' OR regexp_full_match(cigar, '([0-9]+H)?([0-9]+S)?([0-9]+[MID])+([0-9]+S)?([0-9]+H)?')
           AND contains(cigar, 'M')
           AND list_min(regexp_extract_all(cigar, '[0-9]+')::DOUBLE[]) >= 1
           AND list_max(regexp_extract_all(cigar, '[0-9]+')::DOUBLE[]) <= 1e8)
      AND ('*' IN (seq, cigar) OR length(seq) = list_sum(regexp_extract_all(cigar, '([0-9]+)[MIS]', 1)::DOUBLE[]))
      AND (qual = '*' OR regexp_full_match(qual, '[!-~]*') AND length(qual) = if(seq = '*', 0, length(seq)))
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY rec_id) - 1 AS record_no,
       qname, flag, rname, pos, mapq, cigar,
       if(mate_rname = rname AND rname != '*', '=', mate_rname) AS rnext, pnext, tlen,
       if(seq IN ('', '*'), '*', upper(regexp_replace(seq, '[^=ACMGRSVTWYHKDBNacmgrsvtwyhkdbn]', 'N', 'g'))) AS seq,
       if(qual = '', '*', qual) AS qual,
       try_cast(regexp_extract(nm_tag, '^NM:i:([-+]?[0-9]+)$', 1) AS INT) AS nm,
       try_cast(regexp_extract(pa_tag, '^pa:f:([-+.0-9eE]+)$', 1) AS DOUBLE) AS pa,
       if(xa_tag LIKE 'XA:Z:%', substr(xa_tag, 6), NULL) AS xa
FROM storable
