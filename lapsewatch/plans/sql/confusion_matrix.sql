-- uses: score_pairs
SELECT run_id, actual, predicted,
       count(*) FILTER (is_churn = actual AND (score > 0.5) = (predicted = 1)) AS pairs,
       pairs / nullif(count(*) FILTER (is_churn = actual), 0) AS share_of_actual
FROM score_pairs, range(2) a(actual), range(2) p(predicted)
GROUP BY run_id, actual, predicted
