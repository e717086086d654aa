-- uses: dated_payments, dated_logs
SELECT msno, cancel_date, min(day) AS first_listened, count(DISTINCT day) AS listening_days,
       coalesce(sum(secs), 0) AS total_secs
FROM (SELECT DISTINCT msno, day AS cancel_date FROM dated_payments WHERE is_cancel = 1) JOIN dated_logs USING (msno)
WHERE day - cancel_date BETWEEN 1 AND 7 GROUP BY msno, cancel_date
