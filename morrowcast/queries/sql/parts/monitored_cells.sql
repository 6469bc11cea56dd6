-- uses: market_cells, prediction_cells
SELECT * REPLACE (round(value, 9) + 0 AS value) FROM market_cells UNION ALL SELECT * FROM prediction_cells
