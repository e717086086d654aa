-- uses: model_inputs
SELECT * EXCLUDE (is_churn) FROM model_inputs WHERE is_churn IS NULL
