-- uses: clean_logs
WITH observations AS (
    SELECT * FROM (SELECT day >= max(day) OVER () - 15 AS recent, COLUMNS('^num_'), secs AS total_secs
                   FROM clean_logs WHERE day IS NOT NULL)
    UNPIVOT (value FOR column_name IN (num_25, num_50, num_75, num_985, num_100, num_unq, total_secs))
), ranked AS (
    SELECT *, count(*) FILTER (NOT recent) OVER whole_column AS first_count,
           count(*) FILTER (recent) OVER whole_column AS second_count,
           abs(count(*) FILTER (NOT recent) OVER by_value / nullif(first_count, 0)
               - count(*) FILTER (recent) OVER by_value / nullif(second_count, 0)) AS distance,
           row_number() OVER (PARTITION BY column_name, recent ORDER BY value) AS place
    FROM observations
    WINDOW whole_column AS (PARTITION BY column_name), by_value AS (PARTITION BY column_name ORDER BY value)
), edges AS (
    SELECT DISTINCT column_name, value FROM ranked, range(1, 10) t(k)
    WHERE NOT recent AND place = (k * first_count + 9) // 10
), bins AS (
    SELECT column_name, first_count, second_count, max(distance) AS distance,
           greatest(count(*) FILTER (NOT recent) / nullif(first_count, 0), 1e-4) AS a,
           greatest(count(*) FILTER (recent) / nullif(second_count, 0), 1e-4) AS b
    FROM (SELECT *, (SELECT count(*) FROM edges e WHERE e.column_name = r.column_name AND e.value < r.value) AS bin
          FROM ranked r)
    GROUP BY column_name, first_count, second_count, bin
)
SELECT column_name, coalesce(first_count, 0) AS first_count, coalesce(second_count, 0) AS second_count,
       max(distance) AS ks, CASE WHEN ks IS NOT NULL THEN sum((b - a) * ln(b / a)) END AS psi
FROM unnest(['num_25', 'num_50', 'num_75', 'num_985', 'num_100', 'num_unq', 'total_secs']) t(column_name)
LEFT JOIN bins USING (column_name)
GROUP BY column_name, bins.first_count, bins.second_count
