-- One row per day and feature of `featured`.
SELECT * FROM featured UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (series_id, trade_date))))
