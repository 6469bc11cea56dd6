-- uses: price_failures
WITH dated AS (SELECT * FROM event_timeline WHERE event_date IS NOT NULL)
SELECT 'price_days' AS table_name, row_id AS record_id, column_name, check_name FROM price_failures
UNION ALL
SELECT 'event_timeline', event_id, 'event_type', 'not_null' FROM dated WHERE event_type IS NULL
UNION ALL
SELECT 'event_timeline', event_id, 'event_severity', if(coalesce(isnan(event_severity), true), 'not_null', 'in_range')
FROM dated WHERE NOT coalesce(event_severity BETWEEN 0 AND 10, false)
UNION ALL
SELECT 'event_timeline', event_id, 'event_date', 'unique' FROM dated QUALIFY count(*) OVER (PARTITION BY event_date) > 1
