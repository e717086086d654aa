-- uses: purchases, clean_payments
WITH starts AS (
    SELECT DISTINCT msno, day AS start_date FROM purchases p
    WHERE NOT EXISTS (SELECT 1 FROM purchases e WHERE e.msno = p.msno AND e.day < p.day AND p.day - e.expiry <= 30)
)
SELECT p.msno, (row_number() OVER (PARTITION BY p.msno ORDER BY start_date))::INTEGER AS spell_no,
       start_date, max(expiry) AS end_date, count(DISTINCT day) AS purchase_days,
       (SELECT max(day) FROM clean_payments) - max(expiry) > 30 AS lapsed
FROM purchases p ASOF JOIN starts s ON s.msno = p.msno AND p.day >= s.start_date
GROUP BY p.msno, start_date
