-- uses: master_features
SELECT row_id, label AS is_churn, feature, value
FROM (SELECT row_number() OVER () AS row_id, is_churn AS label,
             COLUMNS(* EXCLUDE (msno, city, gender, registered_via))::DOUBLE
      FROM master_features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, label))))
