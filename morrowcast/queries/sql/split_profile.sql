-- uses: usable_rows
SELECT series_id, if(year(trade_date) < 2024, 'development', 'out_of_sample') AS split_name, count(*) AS n_rows,
       min(trade_date) AS first_date, max(trade_date) AS last_date, avg(label) AS up_share
FROM usable_rows GROUP BY ALL
