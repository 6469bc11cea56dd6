-- uses: usable_rows
SELECT series_id, trade_date,
       least(greatest(COLUMNS('_ret_'), quantile_cont(COLUMNS('_ret_'), 0.01) FILTER (year(trade_date) < 2024) OVER series),
             quantile_cont(COLUMNS('_ret_'), 0.99) FILTER (year(trade_date) < 2024) OVER series)
FROM usable_rows
WINDOW series AS (PARTITION BY series_id)
QUALIFY year(min(trade_date) OVER series) < 2024
