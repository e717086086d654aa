-- uses: usage_rollup
SELECT * FROM usage_rollup
