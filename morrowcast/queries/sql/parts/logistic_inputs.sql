-- uses: featured=scorable_rows, cells
SELECT trade_date AS item, model_id, feature, value
FROM cells JOIN (
    SELECT series_id, arg_max(model_id, version_no) AS model_id FROM model_versions WHERE candidate = 'logistic' GROUP BY ALL
) USING (series_id)
