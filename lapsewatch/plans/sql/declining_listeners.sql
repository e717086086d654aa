-- uses: clean_logs
WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day, max(day) AS latest
    FROM clean_logs
), days AS (
    SELECT msno, day - latest AS t, coalesce(sum(secs), 0) AS secs
    FROM (SELECT DISTINCT msno FROM clean_logs WHERE msno IS NOT NULL) CROSS JOIN calendar
    LEFT JOIN clean_logs USING (msno, day) GROUP BY msno, t
)
SELECT msno, avg(secs) FILTER (t < -15) AS earlier_daily_secs, avg(secs) FILTER (t >= -15) AS recent_daily_secs,
       recent_daily_secs / earlier_daily_secs AS rate_ratio, regr_slope(secs, t) AS slope
FROM days GROUP BY msno HAVING recent_daily_secs > 0 AND recent_daily_secs < earlier_daily_secs / 2
