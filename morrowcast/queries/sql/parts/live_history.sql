-- uses: history, ingested
SELECT * FROM history UNION ALL BY NAME SELECT * FROM ingested
