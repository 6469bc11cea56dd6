-- uses: placements
SELECT series_id, candidate, sum(halves) / (2 * sum(n_others)) AS auc FROM placements GROUP BY ALL
