-- uses: long_forecasts
SELECT * EXCLUDE (candidate_no) FROM long_forecasts
