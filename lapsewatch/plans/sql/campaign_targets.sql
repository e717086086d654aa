-- uses: latest_scores
SELECT *, row_number() OVER (PARTITION BY city ORDER BY score DESC, msno) AS risk_rank,
       count(*) OVER (PARTITION BY city) AS city_subscribers
FROM (SELECT msno, coalesce(min(city), 'unknown') AS city, score
      FROM latest_scores LEFT JOIN members USING (msno) GROUP BY msno, score)
QUALIFY risk_rank <= ceil(city_subscribers / 20)
