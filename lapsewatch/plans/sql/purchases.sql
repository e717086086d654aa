-- uses: dated_payments
SELECT * FROM dated_payments WHERE is_cancel = 0 AND expiry >= day
