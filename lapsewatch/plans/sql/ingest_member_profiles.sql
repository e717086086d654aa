-- uses: accepted_cells
SELECT max(cell) FILTER (column_name = 'msno') AS msno,
       max(cell) FILTER (column_name = 'city') AS city,
       max(number) FILTER (column_name = 'bd') AS bd,
       max(cell) FILTER (column_name = 'gender') AS gender,
       max(cell) FILTER (column_name = 'registered_via') AS registered_via,
       max(number) FILTER (column_name = 'registration_init_time') AS registration_init_time
FROM accepted_cells WHERE feed = 'members' GROUP BY file_name, line_no
