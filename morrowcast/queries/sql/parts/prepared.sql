-- The model inputs `z` for the rows of `asked` (item, model_id, feature, value).
SELECT item, model_id, feature, weight, (least(greatest(value, clip_low), clip_high) - center) / divisor AS z
FROM asked JOIN (SELECT model_id, unnest(inputs, recursive := true) FROM model_versions) USING (model_id, feature)
