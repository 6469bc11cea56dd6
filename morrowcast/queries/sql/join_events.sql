-- uses: priced_days, world_events
SELECT series_id, trade_date, price, coalesce(e.event_type, 'none') AS event_type,
       coalesce(e.event_description, 'none') AS event_description, coalesce(e.event_severity, 0) AS event_severity,
       p.event_type AS supplier_event_type, p.event_description AS supplier_event_description,
       p.event_severity AS supplier_event_severity
FROM priced_days p LEFT JOIN world_events e ON event_date = trade_date
