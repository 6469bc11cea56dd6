-- uses: value_counts
SELECT series_id, feature, m, count(*)::INT AS n_values, max(gap)::BIGINT AS gap,
       sum(lately * value) / m AS reference_mean, sum(now * value) / 60 AS current_mean,
       sum(pow(now - 60 * lately / m, 2) / nullif(60 * lately / m, 0)) AS chi, min(lately) = 0 AS unseen,
       CASE n_values
           WHEN 2 THEN max(abs(now / 60 - lately / m)) / sqrt(product((now + lately) / (60 + m)) * (1 / 60 + 1 / m))
           WHEN 4 THEN sqrt(chi) ELSE 99 END AS z
FROM (
    SELECT *, (sum(lately) OVER (PARTITION BY series_id, feature))::BIGINT AS m,
           abs(60 * sum(lately) OVER rising - m * sum(now) OVER rising) AS gap
    FROM value_counts WHERE now + lately > 0
    WINDOW rising AS (PARTITION BY series_id, feature ORDER BY value)
)
GROUP BY series_id, feature, m
