-- uses: roc=../roc_curve, windows=../window_metrics, bins=../reliability_bins, trades=../backtest_ledger
-- uses: leaders=../top_features
SELECT series_id, candidate, curve,
       (row_number() OVER (PARTITION BY series_id, candidate, curve ORDER BY place, trade_date) - 1)::INT AS point_no,
       trade_date, feature, x, y
FROM (
    SELECT series_id, candidate, 'roc' AS curve, -threshold AS place, fpr AS x, tpr AS y FROM roc
    UNION ALL BY NAME
    SELECT series_id, candidate, 'window_auc' AS curve, window_no AS place, first_date AS trade_date, auc AS y FROM windows
    UNION ALL BY NAME
    SELECT series_id, candidate, 'reliability' AS curve, bin_no AS place, mean_proba AS x, up_share AS y FROM bins
    UNION ALL BY NAME
    SELECT series_id, candidate, 'equity' AS curve, trade_date, equity AS y FROM trades
    WHERE candidate NOT IN ('majority', 'persistence', 'stratified')
    UNION ALL BY NAME
    SELECT series_id, candidate, 'top_features' AS curve, rank_no AS place, feature, importance AS y FROM leaders
    WHERE model_id IN (SELECT arg_max(model_id, version_no) FROM model_versions GROUP BY series_id, candidate)
)
