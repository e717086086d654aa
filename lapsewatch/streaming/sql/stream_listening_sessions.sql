WITH plays AS (
    SELECT msno, started_at, song_id, if(isfinite(secs_played), secs_played, 0) AS secs, max(started_at) OVER () AS now,
           started_at > lag(started_at) OVER (PARTITION BY msno ORDER BY started_at) + INTERVAL 30 MINUTE AS opens
    FROM play_events WHERE msno IS NOT NULL AND started_at IS NOT NULL
)
SELECT msno, min(started_at) AS first_play, max(started_at) AS last_play, count(*) AS plays,
       count(DISTINCT song_id) AS songs, sum(secs) AS total_secs, last_play + INTERVAL 30 MINUTE >= now AS is_open
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY msno ORDER BY started_at) AS number FROM plays)
GROUP BY msno, number, now
