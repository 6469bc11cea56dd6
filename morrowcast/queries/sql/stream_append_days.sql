-- uses: levels=advancing_quotes, derived
SELECT series_id AS symbol, trade_date, quote_id, COLUMNS('^price') FROM derived
