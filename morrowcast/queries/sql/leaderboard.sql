-- uses: scored, aucs, performance
SELECT series_id, candidate, kind, auc, sharpe,
       (row_number() OVER (PARTITION BY series_id ORDER BY round(auc, 9) DESC, candidate_no))::INT AS auc_rank,
       (row_number() OVER (PARTITION BY series_id ORDER BY round(sharpe, 9) DESC, candidate_no))::INT AS sharpe_rank,
       row_number() OVER (PARTITION BY series_id, kind ORDER BY round(auc, 9) DESC, candidate_no) = 1 AS best_of_kind
FROM aucs JOIN performance USING (series_id, candidate)
JOIN (SELECT DISTINCT candidate, candidate_no, kind FROM scored) USING (candidate)
WHERE NOT allow_short
