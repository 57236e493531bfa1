WITH leads AS (
    SELECT *, CASE WHEN flag & 64 > 0 THEN 1 WHEN flag & 128 > 0 THEN 2 ELSE 0 END AS mate,
           upper(regexp_replace(seq, '[^ACGTacgt]', 'N', 'g')) AS bases,
           if(qual != '*' AND length(qual) = length(seq), qual, NULL) AS usable
    FROM alignments WHERE flag & 2304 = 0
    QUALIFY rec_id = min(rec_id) OVER (PARTITION BY run_id, qname, mate)
)
SELECT run_id, qname, mate,
       if(mate > 0 AND sum(mate) OVER (PARTITION BY run_id, qname) = 3, 'read' || mate, 'unpaired') AS bucket,
       if(flag & 16 > 0, reverse(translate(bases, 'ACGT', 'TGCA')), bases) AS seq,
       if(flag & 16 > 0, reverse(usable), usable) AS qual,
       list_filter(tags, lambda tag: tag LIKE 'RG:_:%')[1][6:] AS read_group
FROM leads WHERE leads.seq != '*' AND NOT contains(cigar, 'H')
