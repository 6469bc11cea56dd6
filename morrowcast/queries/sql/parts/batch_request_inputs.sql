-- uses: requests, current_versions, cells
SELECT request_id AS item, model_id, feature, value
FROM requests JOIN current_versions USING (series_id, model_alias) JOIN sent_features USING (request_id)
WHERE well_formed
UNION ALL
SELECT request_id, model_id, feature, value
FROM requests JOIN current_versions USING (series_id, model_alias)
JOIN (SELECT * FROM cells QUALIFY trade_date = max(trade_date) OVER (PARTITION BY series_id)) USING (series_id)
WHERE well_formed AND NOT has_features
