SELECT series_id, trade_date, column_name, CASE
    WHEN value IS NULL OR isnan(value) THEN 'not_null'
    WHEN column_name = 'label' THEN if(value IN (0, 1), NULL, 'binary')
    WHEN column_name != 'next_return' AND isinf(value) THEN 'finite' END AS check_name
FROM feature_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (series_id, trade_date))))
WHERE check_name IS NOT NULL
UNION
SELECT series_id, trade_date, 'trade_date', 'unique' FROM feature_rows GROUP BY series_id, trade_date HAVING count(*) > 1
