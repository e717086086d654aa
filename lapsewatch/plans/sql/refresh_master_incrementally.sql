-- uses: master_features
SELECT * FROM master_features
