-- A quote 1,000 places back has a weight below 1e-33, so folding from there on is exact in doubles.
SELECT quote_id, symbol, row_number() OVER w AS seq_no,
       if(seq_no < 26, NULL, list_reduce(list(quote_value) OVER (w ROWS 1000 PRECEDING), lambda e, x: e + (x - e) * 2 / 27)) AS ewma
FROM (SELECT DISTINCT * FROM feed_quotes) WHERE symbol IS NOT NULL AND isfinite(quote_value)
WINDOW w AS (PARTITION BY symbol ORDER BY received_at, quote_id)
