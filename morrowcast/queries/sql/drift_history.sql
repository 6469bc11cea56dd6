SELECT series_id, current_end, run_id, checked_at, drifted_share, prediction_drift, alert
FROM drift_runs WHERE current_end IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, current_end ORDER BY checked_at DESC, run_id DESC) = 1
