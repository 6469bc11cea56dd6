-- uses: scored, aucs
SELECT candidate, count(*) FILTER (label = 1) AS n_up, count(*) FILTER (label = 0) AS n_down,
       (sum(label * mid_rank) - n_up * (n_up + 1) / 2) / nullif(n_up * n_down, 0) AS auc, mean_series_auc
FROM (
    SELECT *, rank() OVER (PARTITION BY candidate ORDER BY proba) + (count(*) OVER (PARTITION BY candidate, proba) - 1) / 2 AS mid_rank
    FROM scored
) LEFT JOIN (SELECT candidate, avg(auc) AS mean_series_auc FROM aucs GROUP BY ALL) USING (candidate)
GROUP BY candidate, mean_series_auc
