-- uses: levels=aligned, derived
SELECT * EXCLUDE (fx_index, fear_index) FROM derived
