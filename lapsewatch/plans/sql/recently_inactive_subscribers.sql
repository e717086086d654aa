-- uses: clean_logs, clean_payments
WITH silent AS (
    SELECT msno, max(day) AS last_active_date, count(DISTINCT day) AS listening_days,
           (SELECT max(day) FROM clean_logs) AS today
    FROM clean_logs GROUP BY msno
)
SELECT msno, last_active_date, (today - last_active_date)::INTEGER AS idle_days, listening_days,
       max(expiry) FILTER (is_cancel = 0 AND expiry >= today) AS paid_until,
       count(*) FILTER (is_cancel = 1 AND day >= last_active_date) > 0 AS has_cancelled
FROM silent JOIN clean_payments USING (msno)
WHERE last_active_date < today - 15
GROUP BY msno, last_active_date, listening_days, today HAVING paid_until IS NOT NULL
