-- uses: csv_records
SELECT feed, file_name, width, lower(trim(name, ' ')) AS column_name, min(place) AS place,
       column_name IN ('msno', 'gender', 'city', 'registered_via', 'payment_method_id') AS is_text
FROM (SELECT feed, file_name, len(fields) AS width, unnest(fields) AS name, generate_subscripts(fields, 1) AS place
      FROM csv_records WHERE is_header)
GROUP BY feed, file_name, width, column_name
