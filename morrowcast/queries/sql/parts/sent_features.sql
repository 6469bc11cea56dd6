-- uses: request_documents, feature_names
WITH objects AS (
    SELECT request_id, document -> '$.features' AS sent FROM request_documents
    WHERE json_type(document, '$.features') = 'OBJECT'
), named AS (
    SELECT request_id, sent, unnest(list_distinct(json_keys(sent) || (SELECT list(feature) FROM feature_names))) AS feature
    FROM objects
)
SELECT request_id, feature,
       if(json_type(sent, '/' || feature) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(sent ->> ('/' || feature) AS DOUBLE), NULL) AS value,
       CASE WHEN feature_no IS NULL THEN 'unknown'
            WHEN NOT list_contains(json_keys(sent), feature) THEN 'missing'
            WHEN NOT coalesce(isfinite(value), false) THEN 'not_number' END AS error
FROM named LEFT JOIN feature_names USING (feature)
