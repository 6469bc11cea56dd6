-- uses: priced_days
SELECT series_id, trade_date, (lead(price) OVER w > price)::DOUBLE AS label,
       lead(price) OVER w / price - 1 AS next_return, price - lag(price) OVER w AS lag_ret_1
FROM priced_days
WINDOW w AS (PARTITION BY series_id ORDER BY trade_date)
QUALIFY label IS NOT NULL AND lag_ret_1 IS NOT NULL
