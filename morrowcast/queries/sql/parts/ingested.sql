-- uses: levels=continued_levels, derived
SELECT * EXCLUDE (is_new) FROM derived WHERE is_new
QUALIFY bool_and(
    price > 0 AND price <= 1000 AND price_return > -100 AND price_return <= 100
    AND coalesce(fx_index BETWEEN 50 AND 200, true) AND coalesce(fear_index > 0 AND fear_index <= 200, true)
) OVER (PARTITION BY series_id)
