-- uses: valid_prices
SELECT series_id,
       count(*) FILTER (trade_date IS NULL) AS undated_rows,
       count(DISTINCT row_id) FILTER (trade_date IS NOT NULL) AS n_rows,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(DISTINCT row_id) FILTER (trade_date IS NOT NULL AND NOT is_valid) AS invalid_rows,
       count(DISTINCT trade_date) FILTER (copies > 1) AS repeated_dates,
       count(trade_date) AS merged_rows,
       count(event_id) FILTER (NOT coalesce(e.event_type IS NOT NULL AND e.event_severity BETWEEN 0 AND 10, false)) AS invalid_events,
       coalesce(year(first_date) BETWEEN 2009 AND 2011 AND year(last_date) >= 2025, false) AS coverage_ok,
       coverage_ok AND merged_rows = n_rows AND invalid_rows = 0 AND repeated_dates = 0 AND invalid_events = 0 AS passed
FROM (
    SELECT row_id, series_id, trade_date, row_id IN (SELECT row_id FROM valid_prices) AS is_valid,
           count(*) OVER (PARTITION BY series_id, trade_date) AS copies
    FROM price_days
) LEFT JOIN event_timeline e ON event_date = trade_date
GROUP BY series_id
