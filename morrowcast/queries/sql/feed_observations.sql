-- uses: last_observations
SELECT symbol, trade_date, quote_value, payload_id, fetched_at FROM last_observations
