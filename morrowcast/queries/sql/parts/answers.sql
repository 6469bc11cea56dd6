-- uses: prepared
WITH RECURSIVE all_nodes AS (
    SELECT model_id, unnest(nodes, recursive := true) FROM model_versions
), walk AS (
    SELECT item, all_nodes.* FROM (SELECT DISTINCT item, model_id FROM asked) JOIN all_nodes USING (model_id) WHERE node_no = 0
    UNION ALL
    SELECT item, child.*
    FROM walk JOIN prepared USING (item, model_id, feature)
    JOIN all_nodes child ON child.model_id = walk.model_id AND child.tree_no = walk.tree_no
     AND child.node_no = if(z <= walk.threshold, walk.left_no, walk.right_no)
)
SELECT item, model_id, series_id, version_no, candidate, CASE candidate
    WHEN 'logistic' THEN 1 / (1 + exp(-intercept - coalesce(weighted, 0)))
    WHEN 'boosted' THEN 1 / (1 + exp(-intercept - coalesce(leaf_sum, 0)))
    WHEN 'forest' THEN leaf_mean
    WHEN 'persistence' THEN (value > 0)::DOUBLE
    ELSE intercept END AS proba_up, if(proba_up >= 0.5, 'up', 'down/flat') AS direction
FROM asked JOIN model_versions USING (model_id)
LEFT JOIN (SELECT item, model_id, sum(weight * z) AS weighted FROM prepared GROUP BY ALL) USING (item, model_id)
LEFT JOIN (
    SELECT item, model_id, sum(leaf_value) AS leaf_sum, avg(leaf_value) AS leaf_mean FROM walk WHERE feature IS NULL GROUP BY ALL
) USING (item, model_id)
WHERE feature = 'lag_ret_1'
