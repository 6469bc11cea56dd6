-- uses: valid_prices
SELECT * FROM valid_prices
QUALIFY coalesce(trade_date > max(trade_date) OVER (
    PARTITION BY series_id ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
