WITH latest AS (
    SELECT *, kind = 'metric' AND regexp_full_match(name, 'fold_[1-5]_auc') AS is_fold
    FROM run_records WHERE isfinite(number)
    QUALIFY row_number() OVER (PARTITION BY run_id, kind, name ORDER BY logged_at DESC, number DESC) = 1
), runs AS (
    SELECT run_id,
           max(number) FILTER (kind = 'param' AND name = 'n_estimators') AS n_estimators,
           max(number) FILTER (kind = 'param' AND name = 'learning_rate') AS learning_rate,
           max(number) FILTER (kind = 'param' AND name = 'num_leaves') AS num_leaves,
           max(number) FILTER (kind = 'param' AND name = 'input_rows') AS input_rows,
           (count(*) FILTER (is_fold))::INTEGER AS folds,
           CASE WHEN folds = 5 THEN avg(number) FILTER (is_fold) END AS mean_auc,
           CASE WHEN folds = 5 THEN max(number) FILTER (is_fold) - min(number) FILTER (is_fold) END AS auc_spread
    FROM (SELECT DISTINCT run_id FROM run_records) LEFT JOIN latest USING (run_id)
    GROUP BY run_id
)
SELECT *, CASE WHEN folds = 5 THEN rank() OVER (ORDER BY round(mean_auc, 12) DESC NULLS LAST) END AS auc_rank
FROM runs
