-- uses: derive_features
SELECT rolled_up, coalesce(city, '*') AS city, coalesce(registered_via, '*') AS registered_via,
       coalesce(age_group, '*') AS age_group, row_count, churners, churn_rate,
       churn_rate / nullif(max(churn_rate) FILTER (rolled_up = 7) OVER (), 0) AS lift, churned_payment
FROM (SELECT grouping(city, registered_via, age_group)::INTEGER AS rolled_up, city, registered_via, age_group,
             count(*) AS row_count, sum(is_churn)::BIGINT AS churners, avg(is_churn) AS churn_rate,
             coalesce(sum(total_payment) FILTER (is_churn = 1), 0) AS churned_payment
      FROM derive_features WHERE is_churn IN (0, 1) GROUP BY CUBE (city, registered_via, age_group))
WHERE row_count > 0
