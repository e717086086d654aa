-- uses: dated_payments
SELECT msno, day AS last_transaction_date, expiry AS expire_date, plan_days,
       CASE WHEN is_cancel = 1 THEN 'cancelled' WHEN is_auto_renew = 1 THEN 'auto_renew' ELSE 'manual' END AS status,
       count(*) OVER (PARTITION BY msno) AS rows_seen
FROM dated_payments
QUALIFY row_number() OVER (PARTITION BY msno ORDER BY day DESC, expiry DESC NULLS LAST, is_cancel DESC NULLS LAST,
                                                      is_auto_renew DESC NULLS LAST, plan_days DESC NULLS LAST) = 1
