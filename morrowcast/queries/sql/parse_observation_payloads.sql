-- uses: observed_values
SELECT * EXCLUDE (fetched_at) FROM observed_values
