-- The rows of `z_scores` with the normal tail beyond `z`, by Simpson's rule.
SELECT *, if(z > 40, 0, 2 / sqrt(2 * pi()) * 0.001 / 3 * list_sum(list_transform(range(10001), lambda i:
    (CASE WHEN i IN (0, 10000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END) * exp(-pow(z + i * 0.001::DOUBLE, 2) / 2)))) AS tail
FROM z_scores
