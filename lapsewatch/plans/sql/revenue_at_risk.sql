-- uses: dated_payments, latest_scores
SELECT plan_days, count(*) AS subscribers, count(*) - count(score) AS unscored,
       count(*) FILTER (score > 0.5) AS high_risk, sum(30 * paid / plan_days) AS monthly_revenue,
       coalesce(sum(30 * paid / plan_days * score), 0) AS expected_loss
FROM (SELECT * FROM dated_payments WHERE is_cancel = 0 AND paid > 0 AND plan_days > 0
      QUALIFY row_number() OVER (PARTITION BY msno ORDER BY day DESC, paid DESC, plan_days DESC) = 1)
LEFT JOIN latest_scores USING (msno)
GROUP BY plan_days
