-- uses: performance
SELECT * FROM performance
