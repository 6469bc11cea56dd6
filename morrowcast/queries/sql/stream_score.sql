-- uses: asked=timely_request_inputs, answers
SELECT request_id, version_no, candidate, proba_up, direction
FROM requests LEFT JOIN answers ON item = request_id WHERE well_formed AND has_features
