-- uses: aligned
SELECT * FROM aligned
