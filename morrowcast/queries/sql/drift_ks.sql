-- uses: featured=scorable_rows, watched=market_cells, drift_tests
SELECT series_id, feature, reference_rows, statistic, p_value, drifted FROM drift_tests WHERE n_values > 5
