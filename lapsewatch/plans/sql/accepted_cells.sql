-- uses: csv_cells, quarantine_csv_lines
SELECT *, try_cast(cell AS DOUBLE) AS number
FROM csv_cells ANTI JOIN quarantine_csv_lines USING (file_name, line_no)
