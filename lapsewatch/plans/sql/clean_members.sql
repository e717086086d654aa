SELECT msno, city, CASE WHEN isfinite(bd) THEN bd END AS bd, gender, registered_via,
       CASE WHEN isfinite(registration_init_time) THEN registration_init_time END AS registration_init_time
FROM members
