-- The rows of `days` with their indicators. Each average folds the whole past of its row.
WITH changes AS (
    SELECT *, row_number() OVER w AS n, price - lag(price) OVER w AS change,
           avg(price) OVER band AS band_mean,
           if(min(price) OVER band = max(price) OVER band, 0, stddev_samp(price) OVER band) AS band_deviation
    FROM days
    WINDOW w AS (PARTITION BY series_id ORDER BY trade_date),
           band AS (PARTITION BY series_id ORDER BY trade_date ROWS 19 PRECEDING)
), averaged AS (
    SELECT *,
           if(n > 14, list_reduce((list(greatest(change, 0)) OVER w)[2:], lambda e, x: e * 13 / 14 + x / 14), NULL) AS gain,
           if(n > 14, list_reduce((list(greatest(-change, 0)) OVER w)[2:], lambda e, x: e * 13 / 14 + x / 14), NULL) AS loss,
           if(n >= 26, (list_reduce(list(price) OVER w, lambda e, x: e + (x - e) * 2 / 13)
                      - list_reduce(list(price) OVER w, lambda e, x: e + (x - e) * 2 / 27)) / price, NULL) AS macd
    FROM changes
    WINDOW w AS (PARTITION BY series_id ORDER BY trade_date)
)
SELECT *, 100 * gain / nullif(gain + loss, 0) AS rsi_14,
       if(n >= 34, macd - list_reduce((list(macd) OVER w)[26:], lambda e, x: 0.8 * e + 0.2 * x), NULL) AS macd_hist,
       if(n >= 20, (price - band_mean + 2 * band_deviation) / nullif(4 * band_deviation, 0), NULL) AS bb_pct_b,
       if(n >= 20, 4 * band_deviation / band_mean, NULL) AS bb_width
FROM averaged
WINDOW w AS (PARTITION BY series_id ORDER BY trade_date)
