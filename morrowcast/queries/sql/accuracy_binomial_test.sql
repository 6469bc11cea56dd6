-- uses: scored
SELECT *, if(n_hits = 0 OR base_rate = 1, 1, list_sum(list_transform(range(n_hits, n_days + 1), lambda k:
    exp(lgamma(n_days + 1) - lgamma(k + 1) - lgamma(n_days - k + 1) + k * ln(base_rate) + (n_days - k) * ln(1 - base_rate))
))) AS p_value
FROM (
    SELECT series_id, candidate, count(*) AS n_days, count(*) FILTER ((proba >= 0.5)::INT = label) AS n_hits,
           greatest(avg(label), avg(1 - label)) AS base_rate
    FROM scored GROUP BY ALL
)
