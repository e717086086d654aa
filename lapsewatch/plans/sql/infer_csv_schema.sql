-- uses: csv_headers, csv_cells
SELECT feed, column_name, count(DISTINCT file_name) AS files, count(cell) AS filled,
       count(*) FILTER (not_a_number) AS non_numeric,
       CASE WHEN is_text OR non_numeric > 0 THEN 'string' ELSE 'double' END AS data_type
FROM csv_headers
LEFT JOIN (SELECT * FROM csv_cells WHERE malformed IS NULL) USING (feed, file_name, column_name, is_text)
GROUP BY feed, column_name, is_text
