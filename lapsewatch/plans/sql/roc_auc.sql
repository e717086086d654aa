-- uses: score_pairs
SELECT run_id, count(*) FILTER (is_churn = 1) AS positives, count(*) FILTER (is_churn = 0) AS negatives,
       (sum(mid_rank * is_churn) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
      FROM score_pairs WINDOW by_score AS (PARTITION BY run_id ORDER BY score))
GROUP BY run_id
