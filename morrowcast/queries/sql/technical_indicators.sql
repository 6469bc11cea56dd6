-- uses: days=priced_days, indicators
SELECT series_id, trade_date, rsi_14, macd, macd_hist, bb_pct_b, bb_width FROM indicators
