-- uses: master_values
SELECT row_id, is_churn, feature, round(value, 6) AS rounded,
       (rank() OVER by_value + count(*) OVER by_value) / 2 AS mid_rank
FROM master_values
WHERE is_churn IN (0, 1) AND feature NOT IN ('bd', 'registration_init_time')
WINDOW by_value AS (PARTITION BY feature ORDER BY round(value, 6))
