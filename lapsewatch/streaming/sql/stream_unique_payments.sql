SELECT DISTINCT msno, payment_method_id,
       CASE WHEN isfinite(payment_plan_days) THEN payment_plan_days END AS payment_plan_days,
       CASE WHEN isfinite(plan_list_price) THEN plan_list_price END AS plan_list_price,
       CASE WHEN isfinite(actual_amount_paid) THEN actual_amount_paid END AS actual_amount_paid,
       CASE WHEN isfinite(is_auto_renew) THEN is_auto_renew END AS is_auto_renew,
       CASE WHEN isfinite(transaction_date) THEN transaction_date END AS transaction_date,
       CASE WHEN isfinite(membership_expire_date) THEN membership_expire_date END AS membership_expire_date,
       CASE WHEN isfinite(is_cancel) THEN is_cancel END AS is_cancel
FROM payments
