SELECT symbol, trade_date, quote_id, quote_value, received_at FROM feed_quotes
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND isfinite(quote_value)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC, quote_id DESC) = 1
