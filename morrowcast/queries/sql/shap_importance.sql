-- uses: linear_contributions
SELECT series_id, feature, avg(abs(shap)) AS mean_abs_shap, arg_max(shap, trade_date) AS latest_shap,
       (row_number() OVER (PARTITION BY series_id ORDER BY round(mean_abs_shap, 9) DESC, feature))::INT AS overall_rank,
       (row_number() OVER (PARTITION BY series_id ORDER BY round(abs(latest_shap), 9) DESC, feature))::INT AS latest_rank
FROM linear_contributions GROUP BY series_id, feature
