WITH extended AS (
    SELECT contig, tile_start, length(bases) AS size,
           upper(bases || lead(bases, 1, '') OVER (PARTITION BY contig ORDER BY tile_start)) AS text
    FROM ref_tiles
), reference AS (
    SELECT contig, tile_start + i AS pos, substr(text, i + 1, 19) AS kmer FROM extended, range(size) AS steps(i)
), strands AS (
    SELECT frag_id, mate, is_rev, length(seq) AS size,
           if(is_rev, reverse(translate(upper(clear), 'ACGT', 'TGCA')), upper(clear)) AS text
    FROM (SELECT *, regexp_replace(seq, '[^ACGTacgt]', 'N', 'g') AS clear FROM seq_reads),
         (VALUES (false), (true)) AS sides(is_rev)
), kmers AS (
    SELECT * EXCLUDE (text), substr(text, q + 1, 19) AS kmer FROM strands, range(size - 18) AS steps(q)
), hits AS (
    SELECT *, q - row_number() OVER (PARTITION BY frag_id, mate, contig, is_rev, pos - q ORDER BY q) AS run
    FROM kmers JOIN reference USING (kmer) WHERE NOT contains(kmer, 'N')
), matches AS (
    SELECT frag_id, mate, contig, is_rev, min(pos) AS ref_start,
           if(is_rev, size - max(q) - 19, min(q))::INT AS q_start, if(is_rev, size - min(q), max(q) + 19)::INT AS q_end
    FROM hits GROUP BY frag_id, mate, size, contig, is_rev, pos - q, run
), seeds AS (
    SELECT * FROM (SELECT frag_id, mate, q_start, q_end, count(*) AS occurrences FROM matches GROUP BY ALL)
    QUALIFY q_end > coalesce(max(q_end) OVER (
        PARTITION BY frag_id, mate ORDER BY q_start, q_end DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
), places AS (
    SELECT * FROM seeds JOIN matches USING (frag_id, mate, q_start, q_end) JOIN ref_contigs USING (contig)
), near AS (
    SELECT copy.*, min(abs(copy.ref_start - anchor.ref_start))::INT AS distance
    FROM places copy JOIN places anchor ON copy.frag_id = anchor.frag_id AND copy.contig = anchor.contig
    WHERE copy.occurrences > 1 AND anchor.occurrences = 1 AND abs(copy.ref_start - anchor.ref_start) <= 10000
    GROUP BY ALL
)
SELECT frag_id, mate, q_start, q_end, occurrences, count(distance) OVER seed AS n_near, contig, is_rev, ref_start, distance
FROM seeds LEFT JOIN near USING (frag_id, mate, q_start, q_end, occurrences)
WHERE occurrences > 1
WINDOW seed AS (PARTITION BY frag_id, mate, q_start)
QUALIFY row_number() OVER (seed ORDER BY distance, contig_id, ref_start, is_rev) = 1
