-- uses: usable_rows=price_moves, tested=window_rows, scored=naive_forecasts, aucs, performance
SELECT series_id, candidate, count(*) AS n_days, auc, avg(((proba >= 0.5) = (label = 1))::INT) AS accuracy, sharpe, max_drawdown
FROM scored JOIN performance USING (series_id, candidate) LEFT JOIN aucs USING (series_id, candidate)
WHERE NOT allow_short GROUP BY ALL
