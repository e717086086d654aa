-- uses: model_inputs
SELECT * FROM model_inputs WHERE is_churn IS NOT NULL
