WITH leads AS (
    SELECT *, CASE WHEN flag & 64 != 0 THEN 1 WHEN flag & 128 != 0 THEN 2 END AS mate, flag & 16 != 0 AS is_rev,
           pos + list_sum(regexp_extract_all(cigar, '([0-9]+)[MD]', 1)::DOUBLE[]) AS beyond,
           flag & 4 = 0 AND rname != '*' AND pos > 0 AND contains(cigar, 'M')
           AND regexp_full_match(cigar, '([0-9]+H)?([0-9]+S)?([0-9]+[MID])+([0-9]+S)?([0-9]+H)?')
           AND list_min(regexp_extract_all(cigar, '[0-9]+')::DOUBLE[]) >= 1
           AND list_max(regexp_extract_all(cigar, '[0-9]+')::DOUBLE[]) <= 1e8 AS mapped
    FROM alignments WHERE flag & 2304 = 0
    QUALIFY row_number() OVER (PARTITION BY run_id, qname, mate ORDER BY rec_id) = 1
), pairs AS (
    SELECT batch_size, run_id,
           (row_number() OVER (PARTITION BY batch_size, run_id ORDER BY least(a.rec_id, b.rec_id)) - 1) // batch_size
               AS batch_no,
           if(a.mapped AND b.mapped AND a.rname = b.rname, greatest(a.beyond, b.beyond) - least(a.pos, b.pos), NULL)
               AS size,
           size < 100000 AND least(a.mapq, b.mapq) >= 20 AS confident,
           greatest(length(a.seq), length(b.seq)) AS seq_len,
           a.is_rev != b.is_rev AND if(a.is_rev, b.pos <= a.pos, a.pos <= b.pos) AS facing
    FROM leads a JOIN leads b USING (run_id, qname), (VALUES (262144), (28)) AS choices(batch_size)
    WHERE a.mate = 1 AND b.mate = 2
), sorted AS (
    SELECT batch_size, run_id, batch_no, list(size ORDER BY size) AS sizes, count(*) AS n, max(seq_len) AS seq_len
    FROM pairs WHERE confident GROUP BY ALL HAVING n >= 20
), quartiles AS (
    SELECT *, sizes[floor(0.25 * n + 1.5)::INT] AS p25, sizes[floor(0.75 * n + 1.5)::INT] AS p75 FROM sorted
), moments AS (
    SELECT batch_size, run_id, batch_no, sizes, n, avg(size) AS mean, stddev_pop(size) AS std
    FROM quartiles, unnest(sizes) AS each(size)
    WHERE size BETWEEN greatest(3 * p25 - 2 * p75, seq_len) AND 3 * p75 - 2 * p25 GROUP BY ALL
), tails AS (
    -- The normal distribution's upper tail, summed in steps of 0.0001.
    SELECT step / 1e4 AS y, sum(exp(-pow((step + 0.5) / 1e4, 2) / 2)) OVER (ORDER BY step DESC) / 1e4 / sqrt(2 * pi()) AS tail
    FROM range(10000, 140000) AS steps(step) QUALIFY step % 100 = 0 AND y <= 10
), limits AS (
    SELECT moments.*, min(floor(mean + y * std + 0.499))::INT AS max_size FROM moments, tails
    WHERE y = 10 OR tail < 1e-5 * (mean + y * std) / (SELECT sum(contig_len) FROM ref_contigs) GROUP BY ALL
), models AS (
    SELECT batch_size, run_id, batch_no, batch_no AS model_batch_no, mean, std, max_size AS own_limit,
           greatest(1e-5, 1e-2 * (len(list_filter(sizes, lambda size: size > max_size)) + 1e-2) / n) AS prior
    FROM limits
)
SELECT batch_size, run_id, batch_no, count(*) AS n_pairs, model_batch_no, mean, std, coalesce(own_limit, 500) AS max_size,
       prior, count(*) FILTER (facing AND size <= coalesce(own_limit, 500)) AS n_fitting
FROM pairs ASOF LEFT JOIN models USING (batch_size, run_id, batch_no)
GROUP BY ALL
