-- uses: model_inputs
WITH levels AS (
    SELECT feature, level,
           count(is_churn) AS training_rows, count(*) - count(is_churn) AS scoring_rows
    FROM model_inputs UNPIVOT (level FOR feature IN (city, gender, registered_via, age_group))
    WHERE is_churn IS NULL OR is_churn IN (0, 1)
    GROUP BY ALL
)
SELECT feature, level,
       (SELECT count(*) FROM levels other
        WHERE other.feature = own.feature AND other.training_rows > 0
          AND (other.level < own.level OR own.training_rows = 0))::INTEGER AS code,
       training_rows, scoring_rows
FROM levels own
