-- uses: ingested
SELECT * FROM ingested
