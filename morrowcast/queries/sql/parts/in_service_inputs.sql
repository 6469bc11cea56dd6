-- uses: cells, versions_in_service
SELECT trade_date AS item, model_id, feature, value FROM cells JOIN versions_in_service USING (series_id, trade_date)
