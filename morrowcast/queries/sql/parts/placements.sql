-- uses: scored
-- For each day, the share of other-label days that it is ranked rightly against.
SELECT series_id, candidate, a.trade_date, a.label, count(*) AS n_others,
       sum(CASE WHEN a.proba = b.proba THEN 1 WHEN (a.proba > b.proba) = (a.label = 1) THEN 2 ELSE 0 END) AS halves,
       halves / (2 * n_others) AS placement
FROM scored a JOIN scored b USING (series_id, candidate)
WHERE a.label != b.label
GROUP BY series_id, candidate, a.trade_date, a.label
