-- uses: csv_headers, accepted_cells, quarantine_csv_lines
SELECT feed, column_name,
       CASE WHEN is_text THEN 'string' ELSE 'double' END AS data_type,
       (SELECT count(DISTINCT (file_name, line_no)) FROM accepted_cells a WHERE a.feed = c.feed) AS row_count,
       (SELECT count(*) FROM quarantine_csv_lines WHERE starts_with(file_name, c.feed || '/')) AS rejected_lines,
       (SELECT count(DISTINCT (file_name, line_no)) FROM accepted_cells a WHERE a.feed = c.feed) - filled
           AS null_count,
       checksum
FROM (SELECT feed, column_name, is_text, count(cell) AS filled,
             coalesce(sum(CASE WHEN is_text THEN length(cell) ELSE number END), 0) AS checksum
      FROM csv_headers LEFT JOIN accepted_cells USING (feed, file_name, column_name, is_text)
      GROUP BY ALL) c
