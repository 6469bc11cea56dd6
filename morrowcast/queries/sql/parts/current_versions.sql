SELECT * FROM model_versions WHERE model_alias IS NOT NULL
QUALIFY version_no = max(version_no) OVER (PARTITION BY series_id, model_alias)
