-- uses: tested=fold_rows, naive_forecasts
SELECT series_id, candidate, count(auc) AS n_folds, avg(auc) AS auc_mean, stddev_pop(auc) AS auc_std
FROM (
    SELECT series_id, candidate, block_no, avg((sign(a.proba - b.proba) + 1) / 2) FILTER (a.label > b.label) AS auc
    FROM naive_forecasts a JOIN naive_forecasts b USING (series_id, candidate, block_no) GROUP BY ALL
)
GROUP BY ALL
