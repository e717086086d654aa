-- uses: clean_logs
SELECT day AS log_date, count(*) FILTER (NOT late) AS row_count,
       count(DISTINCT msno) FILTER (NOT late) AS subscribers,
       coalesce(sum(secs) FILTER (NOT late), 0) AS total_secs,
       coalesce(sum(num_100) FILTER (NOT late), 0) AS num_100,
       count(*) FILTER (late) AS too_late_rows
FROM (SELECT *, loaded_on - day > 7 AS late FROM clean_logs WHERE day IS NOT NULL) GROUP BY day
