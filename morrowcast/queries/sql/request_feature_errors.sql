-- uses: sent_features
SELECT request_id, feature, error FROM sent_features WHERE error IS NOT NULL
