-- uses: responses=../score_request_batch
SELECT series_id, model_alias, direction, data_source, count(*) AS n_predictions, count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (is_new OR isfinite(latency_seconds)) AS n_timed, max(served_at) AS last_served_at
FROM (
    SELECT DISTINCT *, false AS is_new FROM serving_log
    UNION ALL BY NAME
    SELECT DISTINCT request_id, series_id, model_alias, direction, data_source, received_at AS served_at, true AS is_new
    FROM responses JOIN score_requests USING (request_id) WHERE status = 'ok'
)
GROUP BY ALL
