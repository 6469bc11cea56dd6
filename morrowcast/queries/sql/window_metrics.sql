-- uses: scored
SELECT *, avg(auc) OVER w AS auc_mean, min(auc) OVER w AS auc_min, max(auc) OVER w AS auc_max
FROM (
    SELECT series_id, candidate, window_no, min(a.trade_date) AS first_date, max(a.trade_date) AS last_date,
           count(DISTINCT a.trade_date) AS n_days, avg(((a.proba >= 0.5)::INT = a.label)::INT) AS accuracy,
           avg((sign(a.proba - b.proba) + 1) / 2) FILTER (a.label > b.label) AS auc
    FROM scored a JOIN scored b USING (series_id, candidate, window_no) GROUP BY ALL
)
WINDOW w AS (PARTITION BY series_id, candidate)
