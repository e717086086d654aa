-- uses: score_pairs
SELECT run_id, decile, count(*) AS pairs, sum(is_churn)::BIGINT AS churners, min(score) AS min_score,
       avg(is_churn) / nullif(run_churners / run_pairs, 0) AS lift,
       sum(churners) OVER (PARTITION BY run_id ORDER BY decile) / nullif(run_churners, 0) AS captured_share
FROM (SELECT *, count(*) OVER (PARTITION BY run_id) AS run_pairs,
             sum(is_churn) OVER (PARTITION BY run_id) AS run_churners,
             (1 + 10 * (rank() OVER (PARTITION BY run_id ORDER BY score DESC) - 1) // run_pairs)::INTEGER AS decile
      FROM score_pairs)
GROUP BY run_id, decile, run_pairs, run_churners
