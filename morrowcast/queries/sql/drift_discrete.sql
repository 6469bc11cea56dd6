-- uses: featured=scorable_rows, watched=market_cells, drift_tests
SELECT series_id, feature, n_values, CASE n_values WHEN 1 THEN 'constant' WHEN 2 THEN 'z_test' ELSE 'chi_squared' END AS method,
       p_value, drifted
FROM drift_tests WHERE n_values <= 5
