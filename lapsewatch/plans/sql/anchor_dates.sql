-- uses: clean_logs, clean_payments
WITH anchor AS (SELECT max(day) AS latest, max(day) - 15 AS cutoff FROM clean_logs)
SELECT (SELECT max(day) FROM clean_payments) AS snapshot_date,
       latest AS latest_activity_date,
       cutoff AS trend_cutoff,
       (SELECT count(*) FROM clean_logs WHERE day < cutoff) AS logs_first_half,
       (SELECT count(*) FROM clean_logs WHERE day >= cutoff) AS logs_second_half,
       (SELECT count(*) FROM clean_logs WHERE day IS NULL) AS logs_undated,
       (SELECT count(*) FROM clean_payments WHERE day IS NULL) AS payments_undated
FROM anchor
