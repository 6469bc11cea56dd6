-- uses: tested=window_rows, naive_forecasts
SELECT series_id, candidate, trade_date, block_no AS window_no, label, proba FROM naive_forecasts
