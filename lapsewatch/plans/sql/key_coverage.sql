WITH counts AS (
    SELECT (SELECT count(*) FROM train t WHERE t.msno = ids.msno) AS labels,
           (SELECT count(*) FROM members t WHERE t.msno = ids.msno) AS profiles,
           (SELECT count(*) FROM payments t WHERE t.msno = ids.msno) AS paid,
           (SELECT count(*) FROM user_logs t WHERE t.msno = ids.msno) AS played
    FROM (SELECT msno FROM train UNION SELECT msno FROM members
          UNION SELECT msno FROM payments UNION SELECT msno FROM user_logs) ids
    WHERE msno IS NOT NULL
)
SELECT labels > 0 AS in_train, profiles > 0 AS in_members, paid > 0 AS in_payments, played > 0 AS in_user_logs,
       count(*) AS subscribers, sum(paid)::BIGINT AS payment_rows, sum(played)::BIGINT AS log_rows,
       sum(labels * greatest(profiles, 1))::BIGINT AS master_rows
FROM counts GROUP BY ALL
