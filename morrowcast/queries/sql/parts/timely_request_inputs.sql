-- uses: requests
SELECT request_id AS item, model_id, feature, value
FROM sent_features JOIN (
    SELECT request_id, arg_max(model_id, version_no) AS model_id
    FROM requests JOIN model_versions USING (series_id, model_alias)
    WHERE well_formed AND registered_at <= received_at GROUP BY ALL
) USING (request_id)
