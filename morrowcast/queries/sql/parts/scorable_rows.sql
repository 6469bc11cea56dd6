SELECT DISTINCT * EXCLUDE (label, next_return) FROM feature_rows
WHERE isfinite(COLUMNS(* EXCLUDE (series_id, trade_date, label, next_return)))
