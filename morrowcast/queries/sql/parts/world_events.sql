SELECT * FROM event_timeline
WHERE event_date IS NOT NULL AND event_type IS NOT NULL AND event_severity BETWEEN 0 AND 10
QUALIFY event_id = max(event_id) OVER (PARTITION BY event_date)
