SELECT run_id, msno, score, is_churn
FROM past_scores JOIN train USING (msno)
WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND is_churn IN (0, 1)
