-- uses: dated_logs
SELECT log_date,
       count(DISTINCT msno) FILTER (day = log_date) AS active_1d,
       count(DISTINCT msno) FILTER (day > log_date - 7) AS active_7d,
       count(DISTINCT msno) AS active_30d,
       count(DISTINCT msno) FILTER (first_day = log_date) AS first_seen,
       active_1d / nullif(active_30d, 0) AS stickiness
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS log_date FROM dated_logs)
LEFT JOIN (SELECT DISTINCT msno, day, min(day) OVER (PARTITION BY msno) AS first_day FROM dated_logs)
       ON day BETWEEN log_date - 29 AND log_date
GROUP BY log_date
