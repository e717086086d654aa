-- uses: membership_spells, clean_payments
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(start_date)), (SELECT max(day) FROM clean_payments),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM membership_spells
), spans AS (
    SELECT spell_no, date_trunc('month', start_date) AS started,
           CASE WHEN lapsed THEN date_trunc('month', end_date) END AS ended
    FROM membership_spells
)
SELECT month_start,
       count(*) FILTER (started < month_start AND coalesce(ended >= month_start, true)) AS opening,
       count(*) FILTER (started = month_start AND spell_no = 1) AS joined,
       count(*) FILTER (started = month_start AND spell_no > 1) AS returned,
       count(*) FILTER (ended = month_start) AS lost,
       opening + joined + returned - lost AS closing,
       count(*) FILTER (ended = month_start AND started < month_start) / nullif(opening, 0) AS churn_rate
FROM months, spans GROUP BY month_start
