-- uses: clean_payments
SELECT msno,
       count(payment_method_id) AS total_transactions,
       coalesce(sum(paid), 0) AS total_payment,
       avg(plan_days) AS avg_plan_days,
       trunc(coalesce(sum(is_cancel), 0))::BIGINT AS total_cancel_count,
       count(*) FILTER (paid = 0) AS promo_transaction_count,
       (SELECT max(day) FROM clean_payments) - max(day) AS days_since_last_transaction,
       max(day) AS last_transaction_date
FROM clean_payments WHERE msno IS NOT NULL GROUP BY msno
