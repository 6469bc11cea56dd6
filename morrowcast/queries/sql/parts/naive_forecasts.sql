-- uses: blocks
SELECT series_id, unnest(['majority', 'persistence', 'buy_and_hold']) AS candidate, trade_date, block_no, label,
       next_return, unnest([share, (lag_ret_1 > 0)::DOUBLE, 1]) AS proba
FROM tested JOIN (
    SELECT series_id, block_no, avg(label) AS share
    FROM blocks JOIN numbered USING (series_id) WHERE pos < train_end GROUP BY ALL
) USING (series_id, block_no)
