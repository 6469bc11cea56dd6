-- uses: days=live_history, featured, asked=in_service_inputs, answers
WITH labelled AS (
    SELECT series_id, trade_date, (lead(price_return) OVER (PARTITION BY series_id ORDER BY trade_date) > 0)::INT AS label
    FROM days
), logged AS (
    SELECT series_id, model_alias, version_no, round(proba_up, 9) AS proba, label
    FROM (SELECT *, item AS trade_date FROM answers)
    JOIN versions_in_service USING (series_id, trade_date, model_id) JOIN labelled USING (series_id, trade_date)
), ranked AS (
    SELECT series_id, model_alias, (avg(sign(up.proba - down.proba)) + 1) / 2 AS auc
    FROM logged up JOIN logged down USING (series_id, model_alias) WHERE up.label > down.label GROUP BY ALL
)
SELECT series_id, model_alias, count(label) AS n_settled, count(*) - count(label) AS n_pending,
       count(DISTINCT version_no) AS n_versions, avg(label) AS up_share,
       avg(proba) FILTER (label IS NOT NULL) AS mean_proba, avg(((proba >= 0.5) = (label = 1))::INT) AS accuracy,
       any_value(auc) AS auc, avg((proba - label) ** 2) AS brier
FROM logged LEFT JOIN ranked USING (series_id, model_alias) GROUP BY series_id, model_alias
