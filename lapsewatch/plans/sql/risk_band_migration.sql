-- uses: highest_scores
WITH steps AS (
    SELECT run_id AS from_run, lead(run_id) OVER (ORDER BY min(scored_on), run_id) AS to_run
    FROM highest_scores GROUP BY run_id
), bands AS (
    SELECT *, CASE WHEN score > 0.5 THEN 'high' WHEN score > 0.2 THEN 'medium' ELSE 'low' END AS band
    FROM highest_scores
), moves AS (
    SELECT from_run, to_run,
           coalesce(max(band) FILTER (run_id = from_run), 'none') AS from_band,
           coalesce(max(band) FILTER (run_id = to_run), 'none') AS to_band
    FROM steps JOIN bands ON run_id IN (from_run, to_run)
    WHERE to_run IS NOT NULL GROUP BY from_run, to_run, msno
)
SELECT *, count(*) AS subscribers,
       subscribers / sum(subscribers) OVER (PARTITION BY from_run, to_run, from_band) AS share
FROM moves GROUP BY from_run, to_run, from_band, to_band
