-- uses: highest_scores
WITH shared AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, msno, a.score AS score_a, b.score AS score_b, churned
    FROM highest_scores a JOIN highest_scores b USING (msno)
    JOIN (SELECT msno, max(is_churn) AS churned FROM train WHERE is_churn IN (0, 1) GROUP BY msno) USING (msno)
    WHERE a.run_id < b.run_id
), placements AS (
    SELECT own.run_a, own.run_b, own.msno, own.churned,
           avg((1 + sign((own.score_a - other.score_a) * (own.churned - other.churned))) / 2) AS a,
           avg((1 + sign((own.score_b - other.score_b) * (own.churned - other.churned))) / 2) AS b
    FROM shared own
    LEFT JOIN shared other ON other.run_a = own.run_a AND other.run_b = own.run_b AND other.churned = 1 - own.churned
    GROUP BY ALL
)
SELECT run_a, run_b, count(*) FILTER (churned = 1) AS positives, count(*) FILTER (churned = 0) AS negatives,
       avg(a) FILTER (churned = 1) AS auc_a, avg(b) FILTER (churned = 1) AS auc_b,
       sqrt(var_samp(a - b) FILTER (churned = 1) / positives + var_samp(a - b) FILTER (churned = 0) / negatives)
           AS std_error
FROM placements GROUP BY run_a, run_b
