-- uses: score_pairs
WITH levels AS (
    SELECT run_id, score, is_churn,
           unnest(['city', 'registered_via', 'gender']) AS dimension,
           unnest([coalesce(city, 'unknown'), coalesce(registered_via, 'unknown'),
                   coalesce(lower(gender), 'unknown')]) AS level
    FROM score_pairs LEFT JOIN members USING (msno)
)
SELECT run_id, dimension, level,
       count(*) FILTER (is_churn = 1) AS positives, count(*) FILTER (is_churn = 0) AS negatives,
       avg(score) AS mean_score,
       (sum(mid_rank * is_churn) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
      FROM levels WINDOW by_score AS (PARTITION BY run_id, dimension, level ORDER BY score))
GROUP BY run_id, dimension, level
