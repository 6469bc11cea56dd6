-- uses: days=labelled_days, featured
SELECT series_id, trade_date, label, next_return, featured.* EXCLUDE (series_id, trade_date)
FROM featured JOIN days USING (series_id, trade_date)
