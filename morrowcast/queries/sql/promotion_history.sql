SELECT series_id, version_no, candidate, lag(candidate) OVER w AS previous_candidate,
       if(candidate = previous_candidate, 'refreshed', 'promoted') AS status, lead(registered_at) OVER w AS replaced_at
FROM model_versions WHERE model_alias = 'champion'
WINDOW w AS (PARTITION BY series_id ORDER BY version_no)
