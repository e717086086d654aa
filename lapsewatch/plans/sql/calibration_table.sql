-- uses: score_pairs
SELECT run_id, least(floor(score * 10), 9)::INTEGER AS score_bin, count(*) AS pairs,
       avg(score) AS mean_score, avg(is_churn) AS churn_rate, avg((score - is_churn) ** 2) AS brier,
       avg(-ln(greatest(CASE WHEN is_churn = 1 THEN score ELSE 1 - score END, 1e-15))) AS log_loss
FROM score_pairs GROUP BY run_id, score_bin
