-- uses: scored
SELECT series_id, candidate, threshold, avg((proba >= threshold)::INT) FILTER (label = 0) AS fpr,
       avg((proba >= threshold)::INT) FILTER (label = 1) AS tpr
FROM scored JOIN (SELECT DISTINCT series_id, candidate, proba AS threshold FROM scored) USING (series_id, candidate)
GROUP BY series_id, candidate, threshold HAVING fpr + tpr IS NOT NULL
