-- uses: featured=scorable_rows, watched=prediction_cells, drift_tests
SELECT series_id, version_no, reference_mean, current_mean, p_value, drifted
FROM (SELECT series_id FROM featured GROUP BY series_id HAVING count(*) >= 180)
LEFT JOIN drift_tests USING (series_id)
LEFT JOIN (SELECT * FROM current_versions WHERE model_alias = 'champion') USING (series_id)
