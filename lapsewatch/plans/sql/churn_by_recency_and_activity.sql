-- uses: master_features
SELECT CASE WHEN days_since_last_transaction = -1 THEN 'none' WHEN days_since_last_transaction <= 7 THEN '0-7'
            WHEN days_since_last_transaction <= 30 THEN '8-30' WHEN days_since_last_transaction <= 60 THEN '31-60'
            ELSE '61+' END AS recency_band,
       CASE WHEN active_days_second_half = 0 THEN '0' WHEN active_days_second_half <= 3 THEN '1-3'
            WHEN active_days_second_half <= 9 THEN '4-9' ELSE '10+' END AS activity_band,
       count(*) AS row_count, sum(is_churn)::BIGINT AS churners, avg(is_churn) AS churn_rate,
       churners / nullif(sum(churners) OVER (), 0) AS share_of_churners
FROM master_features WHERE is_churn IN (0, 1) GROUP BY recency_band, activity_band
