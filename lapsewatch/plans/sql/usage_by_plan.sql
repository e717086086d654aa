-- uses: dated_logs, purchases
WITH in_force AS (
    SELECT l.msno, l.day, coalesce(p.plan_days, -1) AS plan_days,
           CASE WHEN expiry IS NULL THEN 'none' WHEN l.day > expiry THEN 'expired' ELSE 'covered' END AS status
    FROM (SELECT DISTINCT msno, day FROM dated_logs) l LEFT JOIN purchases p ON p.msno = l.msno AND p.day <= l.day
    QUALIFY row_number() OVER (PARTITION BY l.msno, l.day
                               ORDER BY p.day DESC, expiry DESC, coalesce(p.plan_days, -1) DESC) = 1
)
SELECT date_trunc('month', day)::DATE AS month_start, status, plan_days, count(*) AS log_rows,
       count(DISTINCT msno) AS subscribers, coalesce(sum(secs), 0) AS total_secs
FROM dated_logs JOIN in_force USING (msno, day) GROUP BY ALL
