SELECT DISTINCT *, (next_return > 0)::DOUBLE AS expected_label, if(next_return IS NULL, 'no_next_return', 'mismatch') AS problem
FROM (SELECT series_id, trade_date, if(isnan(COLUMNS('^(label|next_return)$')), NULL, COLUMNS('^(label|next_return)$')) FROM feature_rows)
WHERE label IS DISTINCT FROM expected_label
