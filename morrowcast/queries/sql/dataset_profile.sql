WITH dated AS (SELECT * FROM price_days WHERE trade_date IS NOT NULL), leaders AS (
    SELECT series_id, array_to_string(list(event_type || '=' || n ORDER BY n DESC, event_type)[:5], '|') AS listed
    FROM (SELECT series_id, event_type, count(*) AS n FROM dated WHERE event_type IS NOT NULL GROUP BY ALL)
    GROUP BY series_id
)
SELECT series_id, count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*) FILTER (event_flag != 0) AS flagged_rows, coalesce(max(listed), '') AS top_event_types
FROM dated LEFT JOIN leaders USING (series_id) GROUP BY series_id
