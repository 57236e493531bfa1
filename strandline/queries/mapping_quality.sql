WITH flagged AS (
    SELECT *, contig IN (SELECT alt_contig FROM alt_placements) AS is_alt FROM candidate_hits
), best AS (
    SELECT *, greatest(q_end - q_start, ref_end - ref_start) AS size FROM flagged
    QUALIFY row_number() OVER (PARTITION BY run_id, frag_id, mate ORDER BY is_alt, score DESC, hit_id) = 1
), rivalled AS (
    SELECT run_id, frag_id, mate, a.hit_id, a.score, a.frac_rep,
           pow(1 - (size - a.score) / (5 * size), 2) * if(size >= 50, 3 / ln(size), 1) AS trust,
           greatest(coalesce(max(b.score), 19), coalesce(max(a.tandem_score), 0)) AS sub_score,
           (count(*) FILTER (b.score >= a.score - 7))::INT AS n_close
    FROM best a LEFT JOIN (SELECT * RENAME (run_id AS run, frag_id AS frag, mate AS side) FROM flagged) b
      ON run_id = run AND frag_id = frag AND mate = side AND a.is_alt = b.is_alt AND a.hit_id != b.hit_id
     AND 2 * (least(a.q_end, b.q_end) - greatest(a.q_start, b.q_start))
         >= least(a.q_end - a.q_start, b.q_end - b.q_start)
    GROUP BY ALL
)
SELECT run_id, frag_id, mate, hit_id, sub_score, n_close,
       floor(least(greatest(
           floor(6.02 * (score - sub_score) * trust * trust + 0.499) - floor(4.343 * ln(n_close + 1) + 0.499), 0), 60)
           * (1 - coalesce(frac_rep, 0)) + 0.499)::INT AS mapq
FROM rivalled
