-- uses: csv_cells
SELECT file_name, line_no, coalesce(malformed, 'bad_number') AS reason,
       CASE WHEN malformed IS NULL THEN arg_min(column_name, place) END AS bad_column, line
FROM csv_cells
WHERE malformed IS NOT NULL OR (not_a_number AND NOT is_text)
GROUP BY file_name, line_no, line, malformed
