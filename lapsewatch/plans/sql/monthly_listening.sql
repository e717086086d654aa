-- uses: dated_logs
WITH months AS (
    SELECT msno, unnest(generate_series(date_trunc('month', min(day)), (SELECT max(day) FROM dated_logs),
                                        INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated_logs GROUP BY msno
), totals AS (
    SELECT m.msno, month_start, count(DISTINCT day) AS listening_days, coalesce(sum(secs), 0) AS total_secs
    FROM months m LEFT JOIN dated_logs l ON l.msno = m.msno AND date_trunc('month', day) = month_start
    GROUP BY m.msno, month_start
)
SELECT *, avg(listening_days) OVER by_month AS avg_days_per_month,
       CASE WHEN row_number() OVER by_month > 1
            THEN least(10, total_secs / (lag(total_secs) OVER by_month + 1e-6)) END AS secs_ratio
FROM totals WINDOW by_month AS (PARTITION BY msno ORDER BY month_start)
