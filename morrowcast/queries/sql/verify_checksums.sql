SELECT series_id, count(file_id) AS n_files, coalesce(sum(strlen(body)), 0)::BIGINT AS n_bytes,
       if(prices_sha256 IS NULL, NULL, count(*) FILTER (sha256(body) = prices_sha256) > 0) AS prices_match,
       if(events_sha256 IS NULL, NULL, count(*) FILTER (sha256(body) = events_sha256) > 0) AS events_match,
       prices_match::INT + events_match::INT = 2 AS verified
FROM series_config LEFT JOIN landed_files USING (series_id)
WHERE file_id IS NOT NULL OR prices_sha256 IS NOT NULL OR events_sha256 IS NOT NULL
GROUP BY series_id, prices_sha256, events_sha256
