SELECT model_alias, direction, data_source, count(DISTINCT log_id) AS n_predictions, max(served_at) AS last_served_at
FROM serving_log GROUP BY ALL
