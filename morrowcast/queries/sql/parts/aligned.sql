-- uses: last_quotes
SELECT series_id, own.trade_date, own.quote_value AS price, peer.quote_value AS peer_price,
       fx.quote_value AS fx_index, fear.quote_value AS fear_index
FROM series_config
JOIN last_quotes own ON own.symbol = price_symbol
LEFT JOIN last_quotes peer ON peer.symbol = peer_symbol AND peer.trade_date = own.trade_date
LEFT JOIN last_quotes fx ON fx.symbol = fx_symbol AND fx.trade_date = own.trade_date
LEFT JOIN last_quotes fear ON fear.symbol = fear_symbol AND fear.trade_date = own.trade_date
