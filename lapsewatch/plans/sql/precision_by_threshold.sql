-- uses: score_pairs
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC NULLS LAST, threshold_percent) = 1 AS is_best
FROM (SELECT run_id, step::INTEGER AS threshold_percent,
             count(*) FILTER (score > step / 100) AS flagged,
             count(*) FILTER (score > step / 100 AND is_churn = 1) AS true_positives,
             true_positives / nullif(flagged, 0) AS "precision",
             true_positives / nullif(sum(is_churn), 0) AS recall,
             2 * true_positives / nullif(flagged + sum(is_churn), 0) AS f1
      FROM score_pairs, range(5, 100, 5) t(step)
      GROUP BY run_id, step)
