-- uses: asked=champion_inputs, answers
SELECT series_id, item AS trade_date, 'prediction' AS feature, round(proba_up, 9) AS value FROM answers
