-- uses: clean_logs
SELECT * FROM clean_logs WHERE msno IS NOT NULL AND day IS NOT NULL
