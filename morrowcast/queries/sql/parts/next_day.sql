-- uses: asked=champion_inputs, answers
SELECT series_id, item AS as_of, version_no, candidate, proba_up, direction FROM answers
QUALIFY item = max(item) OVER (PARTITION BY series_id)
