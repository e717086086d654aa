SELECT unnest(['total_transactions', 'total_payment', 'avg_plan_days', 'total_cancel_count',
               'promo_transaction_count', 'days_since_last_transaction', 'total_secs_played', 'total_unique_songs',
               'total_songs_played', 'total_songs_100_percent', 'active_days', 'active_days_first_half',
               'total_secs_first_half', 'active_days_second_half', 'total_secs_second_half']) AS feature
