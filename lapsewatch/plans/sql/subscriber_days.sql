-- uses: dated_logs
SELECT msno, day AS log_date, sum(copies)::BIGINT AS deliveries, count(*) AS records,
       sum(secs) AS total_secs, sum(num_unq) AS num_unq, sum(num_100) AS num_100,
       sum(num_25 + num_50 + num_75 + num_985 + num_100) AS total_songs_daily
FROM (SELECT * EXCLUDE (loaded_on), count(*) AS copies FROM dated_logs GROUP BY ALL)
GROUP BY msno, day
