-- uses: linear_contributions
SELECT * FROM linear_contributions
