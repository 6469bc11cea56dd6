-- uses: drift_tests, feature_names
SELECT series_id, current_start, current_end, reference_rows,
       coalesce(string_agg(feature, ',' ORDER BY feature_no) FILTER (drifted AND feature != 'prediction'), '') AS drifted_features,
       count(*) FILTER (drifted AND feature != 'prediction') AS n_drifted, n_drifted / 23 AS drifted_share,
       bool_or(drifted) FILTER (feature = 'prediction') AS prediction_drift,
       drifted_share >= 0.5 OR coalesce(prediction_drift, false) AS alert
FROM drift_tests LEFT JOIN feature_names USING (feature)
JOIN (SELECT series_id, max(trade_date, 60)[60] AS current_start, max(trade_date) AS current_end FROM featured GROUP BY ALL)
    USING (series_id)
GROUP BY series_id, current_start, current_end, reference_rows
