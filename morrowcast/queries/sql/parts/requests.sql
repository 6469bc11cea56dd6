-- uses: sent_features
SELECT request_id, series_id, model_alias, received_at,
       coalesce(json_type(document, '$.features') = 'OBJECT', false) AS has_features,
       if((document ->> '$.as_of') ~ '\d{4}-\d{2}-\d{2}', try_cast(document ->> '$.as_of' AS DATE), NULL) AS as_of,
       coalesce(json_type(document) = 'OBJECT'
           AND list_has_all(['features', 'as_of'], json_keys(document))
           AND coalesce(json_type(document, '$.features'), 'NULL') IN ('NULL', 'OBJECT')
           AND ((document ->> '$.as_of') IS NULL OR as_of IS NOT NULL AND has_features)
           AND request_id NOT IN (SELECT request_id FROM sent_features WHERE error IS NOT NULL), false) AS well_formed
FROM request_documents
