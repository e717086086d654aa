-- uses: clean_payments
SELECT * FROM clean_payments WHERE msno IS NOT NULL AND day IS NOT NULL
