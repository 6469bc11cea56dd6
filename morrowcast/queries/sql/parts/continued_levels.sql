-- uses: history, last_quotes=last_observations, aligned
SELECT series_id, trade_date, price, peer_price, fx_index, fear_index, risk_index, false AS is_new FROM history
UNION ALL
SELECT aligned.*, last_risk, true
FROM aligned JOIN (
    SELECT series_id, max(trade_date) AS last_date, arg_max(risk_index, trade_date) AS last_risk FROM history GROUP BY ALL
) USING (series_id)
WHERE trade_date > last_date
