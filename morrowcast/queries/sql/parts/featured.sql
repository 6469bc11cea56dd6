-- uses: indicators, world_events
-- The 27 features of those rows of `days` that have them all.
WITH filled AS (
    SELECT *, last_value(fx_index IGNORE NULLS) OVER w AS fx, last_value(fear_index IGNORE NULLS) OVER w AS fear
    FROM indicators LEFT JOIN world_events ON event_date = trade_date
    WINDOW w AS (PARTITION BY series_id ORDER BY trade_date)
), computed AS (
    SELECT series_id, trade_date, fx AS fx_index, fear AS fear_index, price_volatility_7d, price_volatility_30d, spread,
           ln(price / price_lag_1) AS lag_ret_1, ln(price / price_lag_3) AS lag_ret_3, ln(price / price_lag_7) AS lag_ret_7,
           risk_index - lag(risk_index, 21) OVER w AS risk_change,
           coalesce(event_severity > 0, false)::DOUBLE AS event_flag_binary,
           coalesce(event_severity >= 7, false)::DOUBLE AS high_severity_flag,
           price_volatility_7d / (price_volatility_30d + 1e-10) AS vol_ratio,
           rsi_14, macd, macd_hist, bb_pct_b, bb_width,
           ln(price / lag(price, 21) OVER w) AS mom_21, ln(price / lag(price, 63) OVER w) AS mom_63,
           ln(fear / lag(fear, 1) OVER w) AS fear_chg_1, ln(fear / lag(fear, 5) OVER w) AS fear_chg_5,
           ln(fx / lag(fx, 1) OVER w) AS fx_ret_1, ln(fx / lag(fx, 5) OVER w) AS fx_ret_5,
           sin(2 * pi() * (isodow(trade_date) - 1) / 5) AS dow_sin, cos(2 * pi() * (isodow(trade_date) - 1) / 5) AS dow_cos,
           sin(2 * pi() * (month(trade_date) - 1) / 12) AS month_sin, cos(2 * pi() * (month(trade_date) - 1) / 12) AS month_cos
    FROM filled
    WINDOW w AS (PARTITION BY series_id ORDER BY trade_date)
)
SELECT * FROM computed WHERE isfinite(COLUMNS(* EXCLUDE (series_id, trade_date)))
