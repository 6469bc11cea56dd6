-- uses: days=live_history, featured, next_day, watched=monitored_cells, drift_verdicts
SELECT series_id, new_rows, last_date, as_of, proba_up, direction, drifted_share, alert
FROM (SELECT series_id, count(*) - count(row_id) AS new_rows, max(trade_date) AS last_date FROM days GROUP BY ALL)
LEFT JOIN next_day USING (series_id) LEFT JOIN drift_verdicts USING (series_id)
