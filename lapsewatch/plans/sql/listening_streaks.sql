-- uses: dated_logs
WITH days AS (SELECT DISTINCT msno, day FROM dated_logs),
starts AS (SELECT * FROM days EXCEPT SELECT msno, day + 1 FROM days),
ends AS (SELECT * FROM days EXCEPT SELECT msno, day - 1 FROM days),
streaks AS (
    SELECT msno, min(e.day) - s.day + 1 AS length,
           s.day - lag(min(e.day)) OVER (PARTITION BY msno ORDER BY s.day) - 1 AS silence,
           (SELECT max(day) FROM days) - min(e.day) AS idle
    FROM starts s JOIN ends e USING (msno) WHERE e.day >= s.day GROUP BY msno, s.day
)
SELECT msno, sum(length)::BIGINT AS listening_days, count(*) AS streaks, max(length) AS longest_streak,
       coalesce(max(silence), 0) AS longest_silence, coalesce(max(length) FILTER (idle = 0), 0) AS current_streak,
       min(idle) AS idle_days
FROM streaks GROUP BY msno
