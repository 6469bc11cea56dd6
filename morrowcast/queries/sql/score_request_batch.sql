-- uses: days=history, featured, asked=batch_request_inputs, answers
SELECT request_id,
       CASE WHEN NOT well_formed THEN 'invalid' WHEN current_versions.model_id IS NULL THEN 'no_model'
            WHEN item IS NULL THEN 'no_data' ELSE 'ok' END AS status,
       answers.version_no, proba_up, direction,
       if(status = 'ok', if(has_features, 'request', 'snapshot'), NULL) AS data_source,
       if(status = 'ok', if(has_features, as_of, last_day), NULL) AS as_of
FROM requests LEFT JOIN current_versions USING (series_id, model_alias)
LEFT JOIN (SELECT series_id, max(trade_date) AS last_day FROM featured GROUP BY ALL) USING (series_id)
LEFT JOIN answers ON item = request_id
