SELECT msno, loaded_on, payment_method_id,
       CASE WHEN transaction_date BETWEEN 10000000 AND 99999999 AND transaction_date = floor(transaction_date)
            THEN try_strptime(try_cast(transaction_date AS BIGINT)::VARCHAR, '%Y%m%d')::DATE END AS day,
       CASE WHEN membership_expire_date BETWEEN 10000000 AND 99999999
                 AND membership_expire_date = floor(membership_expire_date)
            THEN try_strptime(try_cast(membership_expire_date AS BIGINT)::VARCHAR, '%Y%m%d')::DATE END AS expiry,
       CASE WHEN isfinite(actual_amount_paid) THEN actual_amount_paid END AS paid,
       CASE WHEN isfinite(payment_plan_days) THEN payment_plan_days END AS plan_days,
       CASE WHEN isfinite(is_auto_renew) THEN is_auto_renew END AS is_auto_renew,
       CASE WHEN isfinite(is_cancel) THEN is_cancel END AS is_cancel
FROM payments
