-- uses: measure_names, ranked_measures
SELECT feature, count(DISTINCT rounded) AS distinct_values,
       (sum(mid_rank * is_churn) - sum(is_churn) * (sum(is_churn) + 1) / 2)
           / nullif(sum(is_churn) * sum(1 - is_churn), 0) AS auc,
       greatest(auc, 1 - auc) AS strength
FROM measure_names LEFT JOIN ranked_measures USING (feature) GROUP BY feature
