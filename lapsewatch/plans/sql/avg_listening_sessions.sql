-- uses: monthly_listening
SELECT msno, sum(listening_days)::BIGINT AS sessions, count(*)::INTEGER AS months_observed,
       (count(*) FILTER (listening_days > 0))::INTEGER AS active_months,
       arg_max(listening_days, month_start) AS latest_month_sessions,
       avg(listening_days) AS avg_sessions_per_month,
       latest_month_sessions / avg_sessions_per_month AS latest_to_average
FROM monthly_listening GROUP BY msno
