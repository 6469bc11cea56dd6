-- uses: long_forecasts
SELECT * FROM long_forecasts WHERE label IS NOT NULL AND NOT isnan(next_return)
QUALIFY count(*) OVER (PARTITION BY series_id, trade_date) = 9
