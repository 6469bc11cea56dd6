SELECT * FROM price_days
WHERE trade_date IS NOT NULL AND price > 0 AND price <= 1000 AND NOT isnan(price)
QUALIFY row_id = max(row_id) OVER (PARTITION BY series_id, trade_date)
