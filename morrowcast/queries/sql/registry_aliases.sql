-- uses: current_versions
SELECT series_id, model_alias, version_no, model_id, candidate, registered_at, n_versions
FROM current_versions
JOIN (SELECT series_id, model_alias, count(*) AS n_versions FROM model_versions GROUP BY ALL) USING (series_id, model_alias)
