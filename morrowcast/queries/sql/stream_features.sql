-- uses: days=advancing_prices, featured
SELECT * FROM featured
