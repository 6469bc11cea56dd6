SELECT symbol AS series_id, trade_date, quote_id, quote_value AS price, NULL::DOUBLE AS peer_price
FROM (SELECT DISTINCT * FROM feed_quotes)
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND quote_value > 0 AND quote_value <= 1000
QUALIFY coalesce(trade_date > max(trade_date) OVER (
    PARTITION BY symbol ORDER BY received_at, quote_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
