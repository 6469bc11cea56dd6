WITH headed AS (
    SELECT series_id, sha256(body) AS digest,
           list_transform(string_split(split_part(body, chr(10), 1), ','), lambda name: trim(name, ' "' || chr(13))) AS header
    FROM landed_files WHERE file_path LIKE '%.csv'
), recognised AS (
    SELECT *, CASE
        WHEN list_has_all(header, ['date', 'price', 'peer_price', 'price_return']) THEN 'prices'
        WHEN list_has_all(header, ['date', 'event_type', 'event_description', 'event_severity']) THEN 'events' END AS dataset
    FROM headed
), counted AS (
    SELECT series_id, dataset, count(digest) AS n_files, if(n_files = 1, max(digest), NULL) AS sha256,
           max(if(dataset = 'prices', prices_sha256, events_sha256)) AS recorded
    FROM (SELECT DISTINCT series_id, unnest(['prices', 'events']) AS dataset FROM landed_files)
    LEFT JOIN recognised USING (series_id, dataset) LEFT JOIN series_config USING (series_id)
    GROUP BY series_id, dataset
)
SELECT series_id, dataset, n_files, sha256,
       CASE WHEN n_files = 0 THEN 'missing' WHEN n_files > 1 THEN 'ambiguous' WHEN recorded IS NULL THEN 'recorded'
            WHEN recorded = sha256 THEN 'ok' ELSE 'mismatch' END AS status,
       bool_and(status IN ('ok', 'recorded')) OVER (PARTITION BY series_id) AS published
FROM counted
