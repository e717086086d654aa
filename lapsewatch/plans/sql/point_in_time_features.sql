-- uses: clean_payments, clean_logs
WITH dates(as_of) AS (VALUES (DATE '2024-01-31'), (DATE '2024-02-29'), (DATE '2024-03-31')),
known_payments AS (
    SELECT *, max(day) OVER (PARTITION BY as_of) AS latest
    FROM clean_payments JOIN dates ON loaded_on <= as_of AND coalesce(day <= as_of, true)
), known_logs AS (
    SELECT *, max(day) OVER (PARTITION BY as_of) - 15 AS cutoff
    FROM clean_logs JOIN dates ON loaded_on <= as_of AND coalesce(day <= as_of, true)
), wanted AS (
    SELECT DISTINCT msno, as_of FROM train, dates WHERE msno IS NOT NULL
), paying AS (
    SELECT msno, as_of,
           count(payment_method_id) AS total_transactions,
           coalesce(sum(paid), 0) AS total_payment,
           coalesce(avg(plan_days), 0) AS avg_plan_days,
           trunc(coalesce(sum(is_cancel), 0))::BIGINT AS total_cancel_count,
           count(*) FILTER (paid = 0) AS promo_transaction_count,
           coalesce(max(latest) - max(day), -1) AS days_since_last_transaction
    FROM wanted LEFT JOIN known_payments USING (msno, as_of) GROUP BY msno, as_of
), listening AS (
    SELECT msno, as_of,
           coalesce(sum(secs), 0) AS total_secs_played,
           trunc(coalesce(sum(num_unq), 0))::BIGINT AS total_unique_songs,
           trunc(coalesce(sum(num_25 + num_50 + num_75 + num_985 + num_100), 0))::BIGINT AS total_songs_played,
           trunc(coalesce(sum(num_100), 0))::BIGINT AS total_songs_100_percent,
           count(day) AS active_days,
           count(*) FILTER (day < cutoff) AS active_days_first_half,
           coalesce(sum(secs) FILTER (day < cutoff), 0) AS total_secs_first_half,
           count(*) FILTER (day >= cutoff) AS active_days_second_half,
           coalesce(sum(secs) FILTER (day >= cutoff), 0) AS total_secs_second_half
    FROM wanted LEFT JOIN known_logs USING (msno, as_of) GROUP BY msno, as_of
)
SELECT * FROM paying JOIN listening USING (msno, as_of)
