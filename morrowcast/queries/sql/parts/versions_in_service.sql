-- For each day of `featured` and alias, the highest version registered by that day.
SELECT series_id, trade_date, model_alias, arg_max(model_id, (version_no, model_id)) AS model_id
FROM featured JOIN model_versions USING (series_id)
WHERE model_alias IS NOT NULL AND registered_at::DATE <= trade_date GROUP BY ALL
