-- uses: clean_logs
SELECT day AS log_date, count(*) AS row_count, count(DISTINCT msno) AS subscribers,
       coalesce(sum(secs), 0) AS total_secs, count(*) FILTER (loaded_on - day > 1) AS late_rows,
       max(loaded_on - day)::INTEGER AS max_delay_days,
       count(DISTINCT date_trunc('month', loaded_on))::INTEGER AS batches
FROM clean_logs WHERE day IS NOT NULL GROUP BY day
