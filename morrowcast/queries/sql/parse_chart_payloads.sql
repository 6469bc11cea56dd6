-- uses: chart_values
SELECT * EXCLUDE (fetched_at) FROM chart_values
