-- uses: priced_days
SELECT series_id, trade_date,
       list_filter([1, 3, 5], lambda span: trade_date >= latest - to_years(span))[1] AS within_years,
       price, if(isnan(peer_price), NULL, peer_price) AS peer_price
FROM (SELECT *, max(trade_date) OVER (PARTITION BY series_id) AS latest FROM priced_days)
WHERE trade_date >= latest - INTERVAL 5 YEAR
