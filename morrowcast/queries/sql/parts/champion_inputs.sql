-- uses: cells, current_versions
SELECT trade_date AS item, model_id, feature, value
FROM cells JOIN current_versions USING (series_id) WHERE model_alias = 'champion'
