-- uses: clean_logs
SELECT msno,
       coalesce(sum(secs), 0) AS total_secs_played,
       trunc(coalesce(sum(num_unq), 0))::BIGINT AS total_unique_songs,
       trunc(coalesce(sum(num_25 + num_50 + num_75 + num_985 + num_100), 0))::BIGINT AS total_songs_played,
       trunc(coalesce(sum(num_100), 0))::BIGINT AS total_songs_100_percent,
       count(day) AS active_days,
       count(*) FILTER (day < cutoff) AS active_days_first_half,
       coalesce(sum(secs) FILTER (day < cutoff), 0) AS total_secs_first_half,
       count(*) FILTER (day >= cutoff) AS active_days_second_half,
       coalesce(sum(secs) FILTER (day >= cutoff), 0) AS total_secs_second_half
FROM (SELECT *, max(day) OVER () - 15 AS cutoff FROM clean_logs)
WHERE msno IS NOT NULL GROUP BY msno
