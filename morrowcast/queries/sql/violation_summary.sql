-- uses: price_failures
SELECT series_id, column_name, check_name, count(*) AS n_failures,
       min(row_id, 3)[1] AS example_1, min(row_id, 3)[2] AS example_2, min(row_id, 3)[3] AS example_3
FROM price_failures GROUP BY ALL
