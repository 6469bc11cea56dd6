SELECT feature, feature_no FROM unnest([
    'fx_index', 'fear_index', 'price_volatility_7d', 'price_volatility_30d', 'spread', 'lag_ret_1', 'lag_ret_3',
    'lag_ret_7', 'risk_change', 'event_flag_binary', 'high_severity_flag', 'vol_ratio', 'rsi_14', 'macd', 'macd_hist',
    'bb_pct_b', 'bb_width', 'mom_21', 'mom_63', 'fear_chg_1', 'fear_chg_5', 'fx_ret_1', 'fx_ret_5',
    'dow_sin', 'dow_cos', 'month_sin', 'month_cos'
]) WITH ORDINALITY AS names(feature, feature_no)
