-- uses: membership_spells, clean_payments
WITH firsts AS (
    SELECT coalesce((SELECT min(registered_via) FROM members m WHERE m.msno = s.msno), 'unknown') AS registered_via,
           (least(end_date, (SELECT max(day) FROM clean_payments)) - start_date)::INTEGER AS days, lapsed
    FROM membership_spells s WHERE spell_no = 1
)
SELECT registered_via, duration_days, count(*) AS at_risk,
       count(*) FILTER (lapsed AND days = duration_days) AS lapses,
       product(1 - lapses / at_risk) OVER (PARTITION BY registered_via ORDER BY duration_days) AS survival
FROM (SELECT DISTINCT registered_via, days AS duration_days FROM firsts WHERE lapsed)
JOIN firsts USING (registered_via)
WHERE days >= duration_days GROUP BY registered_via, duration_days
