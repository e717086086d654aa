-- uses: dated_payments, dated_logs
SELECT msno, cancel_date,
       count(DISTINCT day) FILTER (cancel_date - day BETWEEN 1 AND 14) AS recent_days,
       count(DISTINCT day) FILTER (cancel_date - day BETWEEN 15 AND 28) AS earlier_days,
       coalesce(sum(secs) FILTER (cancel_date - day BETWEEN 1 AND 14), 0) AS recent_secs,
       coalesce(sum(secs) FILTER (cancel_date - day BETWEEN 15 AND 28), 0) AS earlier_secs,
       max(day) FILTER (day < cancel_date) AS last_listened
FROM (SELECT DISTINCT msno, day AS cancel_date FROM dated_payments WHERE is_cancel = 1)
LEFT JOIN dated_logs USING (msno)
GROUP BY msno, cancel_date
