WITH described AS (
    SELECT *, CASE WHEN flag & 64 > 0 THEN 1 WHEN flag & 128 > 0 THEN 2 ELSE 0 END AS mate, flag & 2304 = 0 AS is_primary,
      flag & 4 = 0 AND rname != '*' AND pos > 0 AND contains(cigar, 'M')
      AND regexp_full_match(cigar, '(\d+H)?(\d+S)?(\d+[MID])+(\d+S)?(\d+H)?')
      AND list_min(regexp_extract_all(cigar, '\d+')::DOUBLE[]) >= 1
      AND list_max(regexp_extract_all(cigar, '\d+')::DOUBLE[]) <= 1e8 AS mapped,
      list_sum(regexp_extract_all(cigar, '(\d{1,9})[MD]', 1)::BIGINT[])::BIGINT AS span,
      list_sum(regexp_extract_all(cigar, '(\d{1,9})[MIS]', 1)::BIGINT[]) AS read_len
    FROM alignments LEFT JOIN ref_contigs ON rname = contig
), related AS (
    SELECT *, min(rec_id) FILTER (is_primary) OVER (PARTITION BY run_id, qname, mate) AS lead_id,
           bit_or(mate) FILTER (is_primary) OVER (PARTITION BY run_id, qname) AS mates
    FROM described
), checked AS (
    SELECT rec_id, unnest([
        if(flag & 4 = 0 AND NOT mapped, 'bad_placement', NULL),
        if(rname != '*' AND contig IS NULL, 'unknown_contig', NULL),
        if(mapped AND pos - 1 + span > contig_len, 'past_end', NULL),
        if(mapped AND seq != '*' AND length(seq) != read_len, 'seq_length', NULL),
        if(qual != '*' AND length(qual) != length(seq), 'qual_length', NULL),
        if(is_primary AND rec_id != lead_id, 'extra_primary', NULL),
        if(lead_id IS NULL, 'no_primary', NULL),
        if(rec_id = lead_id AND mate > 0 AND mates != 3, 'missing_mate', NULL)]) AS problem
    FROM related
)
SELECT rec_id, problem FROM checked WHERE problem IS NOT NULL
