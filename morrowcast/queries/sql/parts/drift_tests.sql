-- uses: z_scores=drift_statistics, two_sided
-- Counts the orders of the two samples whose distribution functions stay closer than the observed gap.
WITH RECURSIVE paths AS (
    SELECT m, gap, -1 AS i, j, (j = 0)::DOUBLE AS inside, (j = 0)::DOUBLE AS every
    FROM (SELECT m, gap, unnest(range(m + 1)) AS j FROM (SELECT DISTINCT m, gap FROM z_scores WHERE n_values > 5))
    UNION ALL
    SELECT m, gap, i + 1, j,
           if(abs(60 * j - m * (i + 1)) < gap, sum(if(abs(60 * j - m * (i + 1)) < gap, inside, 0)) OVER along, 0),
           sum(every) OVER along
    FROM paths WHERE i < 60
    WINDOW along AS (PARTITION BY m, gap ORDER BY j ROWS UNBOUNDED PRECEDING)
)
SELECT series_id, feature, m AS reference_rows, n_values, gap / (60 * m) AS statistic, reference_mean, current_mean,
       CASE WHEN n_values > 5 THEN 1 - inside / every
            WHEN n_values = 1 THEN 1
            WHEN n_values = 2 THEN tail
            WHEN unseen THEN 0
            WHEN n_values = 3 THEN exp(-chi / 2)
            WHEN n_values = 4 THEN tail + sqrt(2 * chi / pi()) * exp(-chi / 2)
            ELSE (1 + chi / 2) * exp(-chi / 2) END AS p_value,
       p_value < 0.05 AS drifted
FROM two_sided LEFT JOIN (SELECT * FROM paths WHERE i = 60 AND j = m) USING (m, gap)
