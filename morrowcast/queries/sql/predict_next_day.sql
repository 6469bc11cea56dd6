-- uses: days=history, featured, next_day
SELECT * FROM next_day
