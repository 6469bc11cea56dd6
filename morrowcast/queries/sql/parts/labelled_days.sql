-- uses: history
SELECT *, (lead(price_return) OVER w > 0)::DOUBLE AS label, lead(price) OVER w / price - 1 AS next_return
FROM history
WINDOW w AS (PARTITION BY series_id ORDER BY trade_date)
QUALIFY label IS NOT NULL
