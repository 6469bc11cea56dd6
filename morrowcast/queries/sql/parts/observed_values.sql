WITH bodies AS (
    SELECT *, list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: trim(line) != '')[2:] AS lines
    FROM (SELECT DISTINCT * FROM feed_payloads) WHERE provider = 'observations'
), cells AS (
    SELECT *, trim(split_part(line, ',', 1)) AS day_text, trim(split_part(line, ',', 2)) AS value_text
    FROM (SELECT payload_id, symbol, fetched_at, unnest(range(len(lines)))::INT AS position_no, unnest(lines) AS line FROM bodies)
)
SELECT payload_id, position_no, symbol,
       if(day_text ~ '\d{4}-\d{2}-\d{2}', try_cast(day_text AS DATE), NULL) AS trade_date,
       if(value_text ~ '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', try_cast(value_text AS DOUBLE), NULL) AS quote_value,
       fetched_at
FROM cells
QUALIFY bool_and(trade_date IS NOT NULL) OVER (PARTITION BY payload_id) AND isfinite(quote_value)
