-- uses: csv_records, csv_headers
SELECT feed, file_name, line_no, line, column_name, place, is_text,
       CASE WHEN is_broken THEN 'broken_quoting' WHEN len(fields) > width THEN 'too_many_fields' END AS malformed,
       CASE WHEN fields[place] NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None')
            THEN fields[place] END AS cell,
       NOT regexp_full_match(cell, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') AS not_a_number
FROM csv_records JOIN csv_headers USING (feed, file_name)
WHERE NOT is_header
