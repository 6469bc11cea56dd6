-- uses: asked=logistic_inputs, prepared
SELECT series_id, item AS trade_date, feature, weight * (z - usual) AS shap,
       intercept + sum(weight * usual) OVER (PARTITION BY model_id, item) AS base_value
FROM prepared JOIN model_versions USING (model_id)
JOIN (SELECT model_id, feature, avg(z) AS usual FROM prepared WHERE item < DATE '2024-01-01' GROUP BY ALL) USING (model_id, feature)
WHERE item >= DATE '2024-01-01'
