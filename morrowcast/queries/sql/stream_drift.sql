-- uses: featured=scorable_rows, watched=market_cells, drift_verdicts
SELECT * EXCLUDE (drifted_features, prediction_drift) FROM drift_verdicts
