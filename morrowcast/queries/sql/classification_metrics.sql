-- uses: scored, aucs
WITH classes AS (
    SELECT series_id, candidate, class, count(*) FILTER (label = class AND said = class) AS hits,
           count(*) FILTER (label = class) AS actual, count(*) FILTER (said = class) AS predicted
    FROM (SELECT *, (proba >= 0.5)::INT AS said, unnest([0, 1]) AS class FROM scored)
    GROUP BY series_id, candidate, class HAVING actual + predicted > 0
)
SELECT series_id, candidate, sum(class * hits)::BIGINT AS tp, sum(class * (predicted - hits))::BIGINT AS fp,
       sum((1 - class) * hits)::BIGINT AS tn, sum((1 - class) * (predicted - hits))::BIGINT AS fn,
       sum(hits) / sum(actual) AS accuracy, avg(hits / greatest(predicted, 1)) AS macro_precision,
       avg(hits / greatest(actual, 1)) AS macro_recall, avg(2 * hits / (actual + predicted)) AS macro_f1, auc
FROM classes LEFT JOIN aucs USING (series_id, candidate) GROUP BY ALL
