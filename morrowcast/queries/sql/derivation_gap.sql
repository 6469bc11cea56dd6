-- uses: priced_days
WITH tail AS (
    SELECT * FROM priced_days QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY trade_date DESC) <= 250
), gaps AS (
    SELECT series_id, row_number() OVER w > 31 AS checked, list_max(list_filter([
        abs(price_return - own_return), abs(price_lag_1 - previous), abs(spread - (price - peer_price)),
        abs(price_volatility_7d - stddev_samp(own_return) OVER (w ROWS 6 PRECEDING))
    ], lambda one: NOT isnan(one))) AS gap
    FROM (
        SELECT *, lag(price) OVER (PARTITION BY series_id ORDER BY trade_date) AS previous,
               100 * (price / previous - 1) AS own_return
        FROM tail
    )
    WINDOW w AS (PARTITION BY series_id ORDER BY trade_date)
)
SELECT series_id, count(*) FILTER (checked) AS n_checked,
       coalesce(max(gap) FILTER (checked AND gap >= 1e-9), 0) AS max_gap, max_gap > 1e-6 AS warn
FROM gaps GROUP BY series_id
