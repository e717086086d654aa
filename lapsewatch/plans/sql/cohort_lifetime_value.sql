-- uses: dated_payments
WITH history AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY msno))::DATE AS cohort_month,
           date_diff('month', cohort_month, day) AS age,
           date_diff('month', cohort_month, max(day) OVER ()) AS last_age
    FROM dated_payments
)
SELECT cohort_month, step::INTEGER AS months_since, count(DISTINCT msno) AS cohort_size,
       count(DISTINCT msno) FILTER (age = step AND paid > 0) AS payers, payers / cohort_size AS retention,
       coalesce(sum(paid) FILTER (age = step), 0) AS revenue,
       coalesce(sum(paid) FILTER (age <= step), 0) / cohort_size AS value_per_subscriber
FROM (SELECT *, unnest(generate_series(0, last_age)) AS step FROM history)
GROUP BY cohort_month, step
