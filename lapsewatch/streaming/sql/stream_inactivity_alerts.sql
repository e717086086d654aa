-- uses: dated_logs
WITH days AS (SELECT DISTINCT msno, day, max(day) OVER () AS today FROM dated_logs)
SELECT d.msno, d.day AS last_active_date, d.day + 14 AS alert_date, min(later.day) AS returned_on,
       coalesce(returned_on - d.day - 1, d.today - d.day)::INTEGER AS silent_days
FROM days d LEFT JOIN days later ON later.msno = d.msno AND later.day > d.day
WHERE d.day + 14 <= d.today
GROUP BY d.msno, d.day, d.today HAVING coalesce(returned_on > d.day + 14, true)
