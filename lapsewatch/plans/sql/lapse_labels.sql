-- uses: purchases, clean_payments
WITH expiries AS (
    SELECT msno, date_trunc('month', expiry)::DATE AS month_start, max(expiry) AS expiry_date
    FROM purchases WHERE (SELECT max(day) FROM clean_payments) - last_day(expiry) > 30 GROUP BY ALL
)
SELECT e.*, min(day) AS renewed_on, (min(day) IS NULL)::BIGINT AS is_churn
FROM expiries e LEFT JOIN purchases p ON p.msno = e.msno AND expiry > expiry_date AND day <= expiry_date + 30
GROUP BY ALL
