-- uses: master_values
SELECT feature, is_churn, count(*) AS row_count, count(*) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       median(value) AS median_value, stddev_samp(value) AS stddev_value
FROM master_values WHERE feature <> 'is_churn' GROUP BY feature, is_churn
