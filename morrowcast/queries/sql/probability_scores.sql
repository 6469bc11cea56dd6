-- uses: scored
WITH scores AS (
    SELECT series_id, candidate, count(*) AS n_days, avg(pow(proba - label, 2)) AS brier,
           -avg(label * ln(clipped) + (1 - label) * ln(1 - clipped)) AS log_loss
    FROM (SELECT *, least(greatest(proba, 1e-15), 1 - 1e-15) AS clipped FROM scored) GROUP BY ALL
)
SELECT series_id, own.candidate, own.n_days, own.brier, 1 - own.brier / nullif(majority.brier, 0) AS brier_skill, own.log_loss
FROM scores own JOIN scores majority USING (series_id) WHERE majority.candidate = 'majority'
