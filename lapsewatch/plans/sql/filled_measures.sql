-- uses: payment_rollup, usage_rollup
SELECT ids.msno,
       coalesce(total_transactions, 0) AS total_transactions,
       coalesce(total_payment, 0) AS total_payment,
       coalesce(avg_plan_days, 0) AS avg_plan_days,
       coalesce(total_cancel_count, 0) AS total_cancel_count,
       coalesce(promo_transaction_count, 0) AS promo_transaction_count,
       coalesce(days_since_last_transaction, -1) AS days_since_last_transaction,
       coalesce(total_secs_played, 0) AS total_secs_played,
       coalesce(total_unique_songs, 0) AS total_unique_songs,
       coalesce(total_songs_played, 0) AS total_songs_played,
       coalesce(total_songs_100_percent, 0) AS total_songs_100_percent,
       coalesce(active_days, 0) AS active_days,
       coalesce(active_days_first_half, 0) AS active_days_first_half,
       coalesce(total_secs_first_half, 0) AS total_secs_first_half,
       coalesce(active_days_second_half, 0) AS active_days_second_half,
       coalesce(total_secs_second_half, 0) AS total_secs_second_half
FROM (SELECT msno FROM train UNION SELECT msno FROM members) ids
LEFT JOIN payment_rollup p ON p.msno = ids.msno
LEFT JOIN usage_rollup u ON u.msno = ids.msno
