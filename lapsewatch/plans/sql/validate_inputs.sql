-- uses: clean_payments, clean_logs
WITH checks(table_name, rule, failed) AS (
    SELECT 'train', unnest(['missing_key', 'repeated_key', 'bad_label']),
           unnest([msno = '', msno IS NOT NULL AND copies > 1, isnan(is_churn) OR is_churn NOT IN (0, 1)])
    FROM (SELECT *, count(*) OVER (PARTITION BY msno) AS copies FROM train)
    UNION ALL
    SELECT 'members', unnest(['missing_key', 'repeated_key', 'bad_age', 'bad_date']),
           unnest([msno = '', msno IS NOT NULL AND copies > 1, isnan(bd) OR bd NOT BETWEEN 10 AND 90,
                   CASE WHEN signup BETWEEN 10000000 AND 99999999 AND signup = floor(signup)
                        THEN try_strptime(try_cast(signup AS BIGINT)::VARCHAR, '%Y%m%d') END IS NULL])
    FROM (SELECT *, registration_init_time AS signup, count(*) OVER (PARTITION BY msno) AS copies FROM members)
    UNION ALL
    SELECT 'payments', unnest(['missing_key', 'bad_date', 'bad_amount']), unnest([msno = '', day IS NULL, paid < 0])
    FROM clean_payments
    UNION ALL
    SELECT 'user_logs', unnest(['missing_key', 'bad_date', 'bad_seconds', 'repeated_day']),
           unnest([msno = '', day IS NULL, secs NOT BETWEEN 0 AND 86400,
                   msno IS NOT NULL AND day IS NOT NULL AND copies > 1])
    FROM (SELECT *, count(*) OVER (PARTITION BY msno, day) AS copies FROM clean_logs)
), rules(table_name, rule) AS (
    SELECT 'train', unnest(['missing_key', 'repeated_key', 'bad_label'])
    UNION ALL SELECT 'members', unnest(['missing_key', 'repeated_key', 'bad_age', 'bad_date'])
    UNION ALL SELECT 'payments', unnest(['missing_key', 'bad_date', 'bad_amount'])
    UNION ALL SELECT 'user_logs', unnest(['missing_key', 'bad_date', 'bad_seconds', 'repeated_day'])
)
SELECT table_name, rule, count(checks.rule) AS checked_rows,
       count(checks.rule) FILTER (coalesce(failed, true)) AS failed_rows
FROM rules LEFT JOIN checks USING (table_name, rule) GROUP BY table_name, rule
