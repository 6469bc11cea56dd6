"""Column and candidate model names shared by all modules."""

SERIES_COL = "series_id"
DATE_COL = "trade_date"
SERIES_DATE_KEY = [SERIES_COL, DATE_COL]

CALENDAR_FEATURES = ("dow_sin", "dow_cos", "month_sin", "month_cos")

# Model input features. Their order is part of the table schema and breaks ties in feature selection.
FEATURES = (
    "fx_index",
    "fear_index",
    "price_volatility_7d",
    "price_volatility_30d",
    "spread",
    "lag_ret_1",
    "lag_ret_3",
    "lag_ret_7",
    "risk_change",
    "event_flag_binary",
    "high_severity_flag",
    "vol_ratio",
    "rsi_14",
    "macd",
    "macd_hist",
    "bb_pct_b",
    "bb_width",
    "mom_21",
    "mom_63",
    "fear_chg_1",
    "fear_chg_5",
    "fx_ret_1",
    "fx_ret_5",
    *CALENDAR_FEATURES,
)
TARGET_COLS = ("label", "next_return")

# The persistence baseline uses the sign of this feature as its prediction.
LAST_RETURN_COL = "lag_ret_1"

# Candidates are listed in tie-breaking order.
MODELS = ("logistic", "svm", "forest", "network", "boosted")
BASELINES = ("majority", "persistence", "stratified", "buy_and_hold")
CANDIDATES = MODELS + BASELINES
TREE_MODELS = ("forest", "boosted")
DETERMINISTIC_BASELINES = ("majority", "persistence", "buy_and_hold")

CHAMPION = "champion"
CHALLENGER = "challenger"
