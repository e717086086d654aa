-- uses: clean_members, filled_measures
SELECT t.msno,
       CASE WHEN isfinite(is_churn) THEN trunc(is_churn)::BIGINT ELSE -1 END AS is_churn,
       m.* EXCLUDE (msno), f.* EXCLUDE (msno)
FROM train t
LEFT JOIN clean_members m ON m.msno = t.msno
JOIN filled_measures f ON f.msno IS NOT DISTINCT FROM t.msno
