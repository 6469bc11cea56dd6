SELECT series_id, row_id, trade_date, lag(trade_date) OVER (PARTITION BY series_id ORDER BY row_id) AS previous_date
FROM price_days WHERE trade_date IS NOT NULL
QUALIFY trade_date <= previous_date
