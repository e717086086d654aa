SELECT msno, run_id, max(score) AS score, min(scored_on) AS scored_on
FROM past_scores WHERE msno IS NOT NULL AND isfinite(score) AND score BETWEEN 0 AND 1 GROUP BY msno, run_id
