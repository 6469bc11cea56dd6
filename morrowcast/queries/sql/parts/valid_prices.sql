SELECT * FROM (
    SELECT row_id, series_id, trade_date,
           if(isnan(COLUMNS('^(price|peer|spread)|_index$')), NULL, COLUMNS('^(price|peer|spread)|_index$'))
    FROM price_days
)
WHERE trade_date IS NOT NULL AND price > 0 AND price <= 1000
  AND coalesce(price_lag_1 > 0 AND price_lag_1 <= 1000, true)
  AND coalesce(price_lag_3 > 0 AND price_lag_3 <= 1000, true)
  AND coalesce(price_lag_7 > 0 AND price_lag_7 <= 1000, true)
  AND coalesce(fx_index BETWEEN 50 AND 200, true)
  AND coalesce(fear_index > 0 AND fear_index <= 200, true)
  AND coalesce(price_return > -100 AND price_return <= 100, true)
  AND coalesce(risk_index >= 0, true)
  AND coalesce(price_volatility_7d >= 0, true)
  AND coalesce(price_volatility_30d >= 0, true)
