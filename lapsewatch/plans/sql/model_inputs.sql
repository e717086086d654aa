-- uses: master_features, clean_members, filled_measures
WITH everyone AS (
    SELECT * FROM master_features
    UNION ALL BY NAME
    SELECT * FROM clean_members m JOIN filled_measures USING (msno)
    WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.msno = m.msno)
), cleaned AS (
    SELECT * REPLACE (
        coalesce(city, 'unknown') AS city,
        CASE WHEN bd BETWEEN 10 AND 90 THEN bd
             ELSE (SELECT coalesce(median(bd), 28) FROM master_features WHERE bd BETWEEN 10 AND 90) END AS bd,
        lower(coalesce(gender, 'unknown')) AS gender,
        coalesce(registered_via, 'unknown') AS registered_via)
    FROM everyone
)
SELECT *,
       CASE WHEN bd < 18 THEN '0-18' WHEN bd < 25 THEN '19-25' WHEN bd < 35 THEN '26-35'
            WHEN bd < 50 THEN '36-50' WHEN bd < 80 THEN '51-80' ELSE 'Unknown' END AS age_group,
       total_payment / (total_transactions + 1e-6) AS avg_payment_value,
       greatest(0, least(1, total_cancel_count / (total_transactions + 1e-6))) AS cancel_rate,
       greatest(0, least(1, promo_transaction_count / (total_transactions + 1e-6))) AS promo_ratio,
       total_secs_played / (active_days + 1e-6) AS avg_secs_played_daily,
       total_unique_songs / (active_days + 1e-6) AS avg_unique_songs_daily,
       greatest(0, least(1, total_songs_100_percent / (total_songs_played + 1e-6))) AS completion_rate,
       greatest(0, least(1, total_unique_songs / (total_songs_played + 1e-6))) AS uniqueness_rate,
       least(10, total_secs_second_half / (total_secs_first_half + 1e-6)) AS secs_trend_ratio,
       active_days_second_half - active_days_first_half AS activity_trend_abs
FROM cleaned
