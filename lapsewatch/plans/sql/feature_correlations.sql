-- uses: measure_names, ranked_measures
WITH cells AS MATERIALIZED (SELECT * FROM ranked_measures),
variables AS (SELECT feature FROM measure_names UNION SELECT 'is_churn'),
coefficients AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           corr(a.rounded, b.rounded) AS pearson, corr(a.mid_rank, b.mid_rank) AS spearman
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.feature < b.feature
    GROUP BY a.feature, b.feature
    HAVING min(a.rounded) < max(a.rounded) AND min(b.rounded) < max(b.rounded)
)
SELECT * FROM variables a(feature_a) JOIN variables b(feature_b) ON feature_a < feature_b
LEFT JOIN coefficients USING (feature_a, feature_b)
