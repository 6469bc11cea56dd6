SELECT DISTINCT * FROM feature_rows
WHERE label IN (0, 1) AND isfinite(COLUMNS(* EXCLUDE (series_id, trade_date)))
