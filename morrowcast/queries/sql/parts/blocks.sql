SELECT series_id, block_no, train_end, count(*) AS n_test, min(trade_date) AS test_first, max(trade_date) AS test_last
FROM tested GROUP BY ALL
