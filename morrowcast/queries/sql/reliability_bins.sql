-- uses: scored
SELECT series_id, candidate, len(list_filter(range(1, 10), lambda k: sorted[1 + k * (len(sorted) - 1) // 10] < proba))::INT AS bin_no,
       count(*) AS n_days, avg(proba) AS mean_proba, avg(label) AS up_share
FROM scored JOIN (SELECT series_id, candidate, list(proba ORDER BY proba) AS sorted FROM scored GROUP BY ALL) USING (series_id, candidate)
WHERE kind = 'model' GROUP BY ALL
