-- uses: dated_payments
WITH days AS (
    SELECT msno, day, max(plan_days) AS plan_days, max(paid) AS paid, max(expiry) AS expiry,
           row_number() OVER (PARTITION BY msno ORDER BY day) AS n
    FROM dated_payments WHERE is_cancel = 0 GROUP BY msno, day
)
SELECT later.msno, count(*) AS purchase_days, avg(later.day - earlier.day) AS mean_gap_days,
       max(later.day - earlier.day)::INTEGER AS max_gap_days,
       count(*) FILTER (later.day > earlier.expiry) AS late_renewals,
       count(*) FILTER (later.plan_days <> earlier.plan_days) AS plan_changes,
       count(*) FILTER (later.plan_days = earlier.plan_days AND later.paid < earlier.paid) AS price_cuts
FROM days later LEFT JOIN days earlier ON earlier.msno = later.msno AND earlier.n = later.n - 1
GROUP BY later.msno
