-- The rows of `levels` with the thirteen derived columns.
SELECT *,
       lag(price, 1) OVER w AS price_lag_1, lag(price, 3) OVER w AS price_lag_3, lag(price, 7) OVER w AS price_lag_7,
       lag(peer_price, 1) OVER w AS peer_lag_1, lag(peer_price, 3) OVER w AS peer_lag_3,
       lag(peer_price, 7) OVER w AS peer_lag_7,
       if(count(price_return) OVER w7 = 7, stddev_samp(price_return) OVER w7, NULL) AS price_volatility_7d,
       if(count(price_return) OVER w30 = 30, stddev_samp(price_return) OVER w30, NULL) AS price_volatility_30d,
       if(count(peer_return) OVER w7 = 7, stddev_samp(peer_return) OVER w7, NULL) AS peer_volatility_7d,
       if(count(peer_return) OVER w30 = 30, stddev_samp(peer_return) OVER w30, NULL) AS peer_volatility_30d,
       price - peer_price AS spread
FROM (
    SELECT *, 100 * (price / nullif(lag(price) OVER by_day, 0) - 1) AS price_return,
           100 * (peer_price / nullif(lag(peer_price) OVER by_day, 0) - 1) AS peer_return
    FROM levels
    WINDOW by_day AS (PARTITION BY series_id ORDER BY trade_date)
)
WINDOW w AS (PARTITION BY series_id ORDER BY trade_date),
       w7 AS (PARTITION BY series_id ORDER BY trade_date ROWS 6 PRECEDING),
       w30 AS (PARTITION BY series_id ORDER BY trade_date ROWS 29 PRECEDING)
