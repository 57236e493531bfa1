SELECT rec_id, run_id,
       row_number() OVER (
           PARTITION BY run_id ORDER BY contig_id NULLS LAST, if(contig_id IS NULL, 0, pos), rec_id) - 1 AS sort_no,
       concat_ws(chr(9), qname, flag, rname, pos, mapq, cigar, rnext, pnext, tlen, seq, qual,
                 nullif(array_to_string(tags, chr(9)), '')) AS line
FROM alignments LEFT JOIN ref_contigs ON rname = contig
