-- uses: cells
SELECT * FROM cells WHERE feature NOT IN ('dow_sin', 'dow_cos', 'month_sin', 'month_cos')
