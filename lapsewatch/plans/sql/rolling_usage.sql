-- uses: dated_logs
SELECT msno, log_date,
       coalesce(sum(secs) FILTER (day = log_date), 0) AS secs_1d,
       coalesce(sum(secs) FILTER (day > log_date - 7), 0) AS secs_7d,
       coalesce(sum(secs), 0) AS secs_28d,
       count(DISTINCT day) FILTER (day > log_date - 7) AS days_7d,
       count(DISTINCT day) AS days_28d
FROM (SELECT DISTINCT msno, day AS log_date FROM dated_logs) JOIN dated_logs USING (msno)
WHERE day BETWEEN log_date - 27 AND log_date GROUP BY msno, log_date
