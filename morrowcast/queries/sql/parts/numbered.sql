-- uses: usable_rows
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY trade_date) - 1 AS pos,
       count(*) FILTER (trade_date < DATE '2024-01-01') OVER (PARTITION BY series_id) AS n_dev
FROM usable_rows
