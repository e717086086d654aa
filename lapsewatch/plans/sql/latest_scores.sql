SELECT msno, score FROM past_scores WHERE msno IS NOT NULL AND isfinite(score) AND score BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY msno ORDER BY scored_on DESC, score DESC) = 1
