-- uses: scored, placements, aucs
WITH best AS (
    SELECT series_id, first(candidate ORDER BY auc DESC, candidate_no) AS best_baseline
    FROM aucs JOIN (SELECT DISTINCT candidate, candidate_no FROM scored WHERE kind = 'baseline') USING (candidate) GROUP BY ALL
), by_label AS (
    SELECT series_id, own.candidate, best_baseline, label, avg(own.placement - other.placement) AS delta,
           var_samp(own.placement - other.placement) / count(*) AS spread
    FROM placements own JOIN placements other USING (series_id, trade_date, label) JOIN best USING (series_id)
    WHERE other.candidate = best_baseline AND own.candidate IN (SELECT candidate FROM scored WHERE kind = 'model')
    GROUP BY ALL
)
SELECT series_id, candidate, best_baseline, avg(delta) AS delta_auc,
       CASE WHEN sum(spread) > 1e-15 THEN abs(delta_auc) / sqrt(sum(spread)) WHEN abs(delta_auc) < 1e-12 THEN 0 ELSE 99 END AS z
FROM by_label GROUP BY series_id, candidate, best_baseline HAVING count(spread) = 2
