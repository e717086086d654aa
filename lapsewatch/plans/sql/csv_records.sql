WITH lines AS (
    SELECT *, split_part(file_name, '/', 1) AS feed,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN is_header THEN replace(line, chr(65279), '') ELSE line END || ',' AS terminated
    FROM csv_lines
    WHERE regexp_matches(file_name, '^(train|members|payments|user_logs)/')
)
SELECT feed, file_name, line_no, line, is_header,
       NOT regexp_full_match(terminated, '(("([^"]|"")*"|[^",]*),)+') AS is_broken,
       [CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE left(field, length(field) - 1) END
        FOR field IN regexp_extract_all(terminated, '("([^"]|"")*"|[^",]*),')] AS fields
FROM lines
WHERE is_header OR NOT regexp_full_match(line, ' *')
