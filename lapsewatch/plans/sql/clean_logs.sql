SELECT msno, loaded_on,
       CASE WHEN date BETWEEN 10000000 AND 99999999 AND date = floor(date)
            THEN try_strptime(try_cast(date AS BIGINT)::VARCHAR, '%Y%m%d')::DATE END AS day,
       CASE WHEN isfinite(num_25) THEN num_25 END AS num_25,
       CASE WHEN isfinite(num_50) THEN num_50 END AS num_50,
       CASE WHEN isfinite(num_75) THEN num_75 END AS num_75,
       CASE WHEN isfinite(num_985) THEN num_985 END AS num_985,
       CASE WHEN isfinite(num_100) THEN num_100 END AS num_100,
       CASE WHEN isfinite(num_unq) THEN num_unq END AS num_unq,
       CASE WHEN isfinite(total_secs) THEN total_secs END AS secs
FROM user_logs
