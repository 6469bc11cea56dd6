SELECT *, if(json_valid(coalesce(body, '{}')), coalesce(body, '{}'), NULL)::JSON AS document
FROM (SELECT DISTINCT * FROM score_requests)
