-- uses: z_scores=auc_differences, two_sided
SELECT series_id, candidate, best_baseline, delta_auc, tail AS p_value,
       max(least(1, (6 - place) * tail)) OVER (PARTITION BY series_id ORDER BY place) AS p_holm
FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY tail) AS place FROM two_sided)
