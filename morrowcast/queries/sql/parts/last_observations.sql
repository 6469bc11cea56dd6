-- uses: chart_values, observed_values
SELECT * FROM (SELECT * FROM chart_values UNION ALL SELECT * FROM observed_values)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, payload_id DESC, position_no DESC) = 1
