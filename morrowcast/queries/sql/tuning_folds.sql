-- uses: tested=fold_rows, blocks
SELECT series_id, block_no AS fold_no, count(*) AS n_train, n_test,
       min(trade_date) AS train_first, max(trade_date) AS train_last, test_first, test_last
FROM blocks JOIN numbered USING (series_id) WHERE pos < train_end GROUP BY ALL
