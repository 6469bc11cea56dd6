SELECT model_alias, upper_bound, count(*) FILTER (latency_seconds <= upper_bound) AS n_within,
       count(*) AS n_total, sum(latency_seconds) AS total_seconds
FROM (
    SELECT *, unnest([0.001, 0.0025, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1]::DOUBLE[]) AS upper_bound
    FROM (SELECT DISTINCT * FROM serving_log) WHERE isfinite(latency_seconds)
)
GROUP BY ALL
