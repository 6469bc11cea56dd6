-- uses: tested=window_rows, blocks
SELECT series_id, train_mode, block_no AS window_no, count(*) AS n_train, n_test,
       min(trade_date) AS train_first, max(trade_date) AS train_last, test_first, test_last
FROM (SELECT *, unnest(['expanding', 'rolling']) AS train_mode FROM blocks) JOIN numbered USING (series_id)
WHERE pos < train_end AND (train_mode = 'expanding' OR pos >= train_end - 1260)
GROUP BY ALL
