WITH results AS (
    SELECT *, try_cast(body AS JSON) -> '$.chart.result[0]' AS result
    FROM (SELECT DISTINCT * FROM feed_payloads) WHERE provider = 'chart'
), lists AS (
    SELECT *, result ->> '$.meta.exchangeTimezoneName' AS zone_name, (result -> '$.timestamp')::BIGINT[] AS times,
           (result -> '$.indicators.quote[0].close')::DOUBLE[] AS closes
    FROM results
), points AS MATERIALIZED (
    SELECT payload_id, symbol, fetched_at, zone_name,
           unnest(range(len(times)))::INT AS position_no, unnest(times) AS moment, unnest(closes) AS quote_value
    FROM lists WHERE len(times) = len(closes) AND zone_name IN (SELECT name FROM pg_timezone_names())
)
SELECT payload_id, position_no, symbol, timezone(zone_name, to_timestamp(moment))::DATE AS trade_date, quote_value, fetched_at
FROM points WHERE moment IS NOT NULL AND quote_value IS NOT NULL
