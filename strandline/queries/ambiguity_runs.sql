WITH letters AS (
    SELECT contig, unnest(string_split(bases, '')) AS letter, tile_start + unnest(range(length(bases))) AS place
    FROM ref_tiles
), ambiguous AS (
    SELECT *, place - row_number() OVER (PARTITION BY contig, letter ORDER BY place) AS run
    FROM letters WHERE NOT contains('ACGTacgt', letter)
), offsets AS (
    SELECT contig, sum(contig_len) OVER (ORDER BY contig_id) - contig_len AS base_offset FROM ref_contigs
)
SELECT contig, min(place) AS run_start, count(*) AS run_len, letter, min(base_offset + place)::BIGINT AS global_start
FROM ambiguous JOIN offsets USING (contig) GROUP BY contig, letter, run
