-- uses: dated_payments
WITH promotions AS (
    SELECT msno, min(day) AS promo_day FROM dated_payments WHERE is_cancel = 0 AND paid = 0 GROUP BY msno
), outcomes AS (
    SELECT promo_day, count(*) FILTER (day <= promo_day) > 0 AS paid_before,
           min(day - promo_day) FILTER (day - promo_day BETWEEN 1 AND 60) AS days_to_pay
    FROM promotions LEFT JOIN (SELECT * FROM dated_payments WHERE is_cancel = 0 AND paid > 0) USING (msno)
    GROUP BY msno, promo_day
)
SELECT date_trunc('month', promo_day)::DATE AS promo_month, paid_before, count(*) AS subscribers,
       count(days_to_pay) AS converted, converted / subscribers AS conversion_rate,
       avg(days_to_pay) AS mean_days_to_pay
FROM outcomes GROUP BY promo_month, paid_before
