-- uses: last_quotes
SELECT * FROM last_quotes
