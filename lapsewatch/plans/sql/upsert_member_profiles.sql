-- uses: clean_members
SELECT *, NULL::BIGINT AS update_id FROM clean_members ANTI JOIN member_updates USING (msno)
UNION ALL
SELECT msno, city, CASE WHEN isfinite(bd) THEN bd END, gender, registered_via,
       CASE WHEN isfinite(registration_init_time) THEN registration_init_time END, update_id
FROM member_updates WHERE msno IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msno ORDER BY changed_at DESC, update_id DESC) = 1 AND NOT is_deleted
