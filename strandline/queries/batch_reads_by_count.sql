WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY run_id ORDER BY frag_id) - 1 AS frag_no FROM seq_reads
), limited AS (
    SELECT *, unnest([262144, 256])::BIGINT AS fragment_limit FROM numbered
)
SELECT fragment_limit, run_id, frag_no // fragment_limit AS batch_no, min(frag_id) AS first_frag_id,
       max(frag_id) AS last_frag_id, count(*) AS n_reads, sum(length(seq))::BIGINT AS n_bases
FROM limited GROUP BY ALL
