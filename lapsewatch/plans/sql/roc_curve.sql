-- uses: score_pairs
SELECT DISTINCT run_id, score AS threshold,
       count(*) FILTER (is_churn = 1) OVER falling AS true_positives,
       count(*) FILTER (is_churn = 0) OVER falling AS false_positives,
       true_positives / nullif(sum(is_churn) OVER whole_run, 0) AS tpr,
       false_positives / nullif(sum(1 - is_churn) OVER whole_run, 0) AS fpr,
       true_positives / (true_positives + false_positives) AS "precision"
FROM score_pairs
WINDOW whole_run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY score DESC)
