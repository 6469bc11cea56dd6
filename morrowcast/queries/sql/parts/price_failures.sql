WITH dated AS (SELECT * FROM price_days WHERE trade_date IS NOT NULL)
SELECT series_id, row_id, 'price' AS column_name, 'not_null' AS check_name FROM dated WHERE price IS NULL OR isnan(price)
UNION ALL
SELECT series_id, row_id, 'trade_date', 'unique' FROM dated QUALIFY count(*) OVER (PARTITION BY series_id, trade_date) > 1
UNION ALL
SELECT series_id, row_id, name, 'in_range' FROM dated UNPIVOT (value FOR name IN (COLUMNS('^price|_index$')))
WHERE NOT isnan(value) AND NOT CASE
    WHEN name = 'price' OR name LIKE 'price_lag%' THEN value > 0 AND value <= 1000
    WHEN name = 'fx_index' THEN value BETWEEN 50 AND 200
    WHEN name = 'fear_index' THEN value > 0 AND value <= 200
    WHEN name = 'price_return' THEN value > -100 AND value <= 100
    ELSE value >= 0 END
