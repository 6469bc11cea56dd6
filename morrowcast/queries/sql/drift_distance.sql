-- uses: featured=scorable_rows, watched=market_cells, value_counts
WITH shares AS (
    SELECT *, now / 60 AS q, ever / sum(ever) OVER whole AS p, sum(ever * value) OVER whole / sum(ever) OVER whole AS mean
    FROM value_counts WINDOW whole AS (PARTITION BY series_id, feature)
), areas AS (
    SELECT *, abs(sum(p) OVER rising - sum(q) OVER rising) * (lead(value) OVER rising - value) AS area
    FROM shares WINDOW rising AS (PARTITION BY series_id, feature ORDER BY value)
)
SELECT series_id, feature, if(count(*) > 5, 'wasserstein', 'jensen_shannon') AS method,
       if(count(*) > 5, sum(area) / greatest(sqrt(sum(p * pow(value - mean, 2))), 0.001),
          sqrt(greatest(0, sum(if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0)) / 2))) AS distance,
       distance >= 0.1 AS drifted
FROM areas GROUP BY series_id, feature
