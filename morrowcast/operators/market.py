"""Clean and deduplicate raw market data into one row per series and date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
)

from morrowcast.columns import DATE_COL, SERIES_COL, SERIES_DATE_KEY
from morrowcast.functions.expressions import to_column_map, to_aliased_columns
from morrowcast.functions.numeric import all_finite, nan_to_null
from morrowcast.functions.rolling import (
    lag_value,
    series_window,
    percent_return,
    rolling,
)
from morrowcast.operators.contracts import (
    EVENT_CHECKS,
    OWN_PRICE_CHECKS,
    PRICE_CHECKS,
    Check,
    failed_checks,
    passes_checks,
)
from morrowcast.operators.dedupe import keep_latest
from morrowcast.operators.skew import join_skewed
from morrowcast.runtime import repartition_for_compute
from morrowcast.sources.tables import TABLE_SCHEMAS

LAGS = (1, 3, 7)
VOLATILITY_PERIODS = (7, 30)

# Number of price rows needed to compute the derived columns of one row.
LOOKBACK_ROWS = max(VOLATILITY_PERIODS) + 1

# Maps each market column to the series config column that holds its feed symbol.
FEED_SYMBOLS = {
    "price": "price_symbol",
    "peer_price": "peer_symbol",
    "fx_index": "fx_symbol",
    "fear_index": "fear_symbol",
}

# Default values for dates without an event.
NO_EVENT_DEFAULTS = {
    "event_type": "none",
    "event_description": "none",
    "event_severity": 0,
}

# The join fans out every date of a symbol to each series that uses it, so keep salt buckets small.
_SERIES_PER_PART = 2_000


def _nan_to_null(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def filter_valid_prices(
    prices: DataFrame, checks: Sequence[Check] = PRICE_CHECKS
) -> DataFrame:
    """Return the rows that have a date and pass ``checks``, with NaN replaced by null."""
    return _nan_to_null(
        prices.filter(f"{DATE_COL} IS NOT NULL").filter(passes_checks(checks))
    )


def build_price_history(
    prices: DataFrame, checks: Sequence[Check] = PRICE_CHECKS
) -> DataFrame:
    """Deduplicate prices, keeping the latest valid row for each series and date."""
    return keep_latest(filter_valid_prices(prices, checks), SERIES_DATE_KEY, "row_id")


def build_own_price_history(prices: DataFrame) -> DataFrame:
    """Like :func:`build_price_history`, but validate only the series' own price."""
    return build_price_history(prices, OWN_PRICE_CHECKS)


def get_event_keys(events: DataFrame) -> list[str]:
    """Return the join keys for events. Without a series column, events apply to all series."""
    return SERIES_DATE_KEY if SERIES_COL in events.columns else [DATE_COL]


def build_event_history(events: DataFrame) -> DataFrame:
    """Return the latest valid event for each date, with ``event_date`` renamed to ``trade_date``."""
    valid = (
        events.filter("event_date IS NOT NULL")
        .filter(passes_checks(EVENT_CHECKS))
        .withColumnRenamed("event_date", DATE_COL)
    )
    return keep_latest(valid, get_event_keys(events), "event_id")


def find_rejected_rows(
    raw: DataFrame,
    checks: Sequence[Check],
    id_column: str,
    date_column: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the raw rows excluded from the history, each with its ``reason`` and failed checks.

    Invalid rows are found by a filter. Valid rows are joined only against the few dates that have duplicates.
    """
    checked = raw.withColumn("failed", failed_checks(checks))
    checked = checked.withColumn(
        "reason",
        expr(
            f"IF({date_column} IS NULL, 'undated', IF(size(failed) > 0, 'invalid', 'superseded'))"
        ),
    )
    dedupe_keys = [*keys, date_column]
    valid = checked.filter("reason = 'superseded'")
    duplicates = (
        valid.groupBy(*dedupe_keys)
        .agg(F.max(id_column).alias("_last"), count("*").alias("_n"))
        .filter("_n > 1")
    )
    superseded = (
        valid.join(duplicates, dedupe_keys)
        .filter(f"{id_column} < _last")
        .select(checked.columns)
    )
    return checked.filter("reason != 'superseded'").union(superseded)


def with_events(history: DataFrame, events: DataFrame) -> DataFrame:
    """Left join events onto the history, filling in defaults for dates without one.

    Events on dates missing from the history are dropped, not moved to another date.
    The supplier's own event columns are kept as ``supplier_*``.
    """
    keys = get_event_keys(events)
    renamed = history.withColumnsRenamed(
        {name: f"supplier_{name}" for name in NO_EVENT_DEFAULTS}
    )
    return renamed.join(
        build_event_history(events).select(*keys, *NO_EVENT_DEFAULTS), keys, "left"
    ).fillna(NO_EVENT_DEFAULTS)


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes that have a symbol, a date and a finite value."""
    return quotes.dropna(subset=["symbol", DATE_COL]).filter(all_finite("quote_value"))


def get_latest_daily_values(
    quotes: DataFrame, arrival: Sequence[str] = ("received_at", "quote_id")
) -> DataFrame:
    """Return the latest valid quote for each symbol and date. A later missing value never overwrites it."""
    return keep_latest(filter_valid_quotes(quotes), ["symbol", DATE_COL], *arrival)


def align_feeds(
    quotes: DataFrame,
    config: DataFrame,
    columns: Sequence[str] = tuple(FEED_SYMBOLS),
    after: str | None = None,
) -> DataFrame:
    """Pivot each series' feeds into columns on the dates its own price traded; gaps in other feeds stay null.

    ``after`` names a date column of ``config`` to use as an exclusive lower bound for each series. Most series share
    their currency and fear symbols, so the join is salted to handle the skew.
    """
    explode_expr = f"posexplode(array({', '.join(FEED_SYMBOLS[name] for name in columns)})) AS (role, symbol)"
    series_symbols = config.selectExpr(
        SERIES_COL, *filter(None, [after]), explode_expr
    ).filter("symbol IS NOT NULL")
    daily_quotes = quotes.select("symbol", DATE_COL, "quote_value")
    joined = join_skewed(
        series_symbols,
        daily_quotes,
        ["symbol"],
        SERIES_COL,
        rows_per_part=_SERIES_PER_PART,
    )
    if after:
        joined = joined.filter(f"{DATE_COL} > {after}")
    pivot_exprs = {
        name: f"max(IF(role = {role}, quote_value, NULL))"
        for role, name in enumerate(columns)
    }
    return (
        repartition_for_compute(joined, SERIES_COL)
        .groupBy(*SERIES_DATE_KEY)
        .agg(*to_aliased_columns(**pivot_exprs))
        .filter("price IS NOT NULL")
    )


def with_price_columns(history: DataFrame, **sources: str) -> DataFrame:
    """Add the percent return, lags and rolling volatilities of each source column, prefixed with its keyword."""
    derived_columns: dict[str, Column] = {
        f"{prefix}_return": percent_return(source) for prefix, source in sources.items()
    }
    return_names = list(derived_columns)
    derived_columns |= {
        f"{prefix}_lag_{lag}": lag_value(source, lag)
        for prefix, source in sources.items()
        for lag in LAGS
    }
    volatilities = {
        f"{prefix}_volatility_{period}d": rolling(
            "stddev_samp", f"{prefix}_return", period
        )
        for prefix in sources
        for period in VOLATILITY_PERIODS
    }
    return history.withColumns(derived_columns).withColumns(
        {name: nan_to_null(name) for name in return_names} | volatilities
    )


def with_market_columns(history: DataFrame) -> DataFrame:
    """Add the thirteen derived columns of the price table."""
    derived = with_price_columns(history, price="price", peer="peer_price")
    return derived.withColumn("spread", expr("price - peer_price"))


def get_history_tails(history: DataFrame) -> DataFrame:
    """Return one row per series with the state needed to extend its history incrementally."""
    recent = f"slice(sort_array(collect_list(struct({DATE_COL}, price, peer_price)), false), 1, {LOOKBACK_ROWS})"
    last_risk = f"max_by(risk_index, IF(risk_index IS NULL, NULL, {DATE_COL}))"
    aggregates = to_aliased_columns(
        last_date=f"max({DATE_COL})",
        last_row_id="max(row_id)",
        last_risk=last_risk,
        recent=recent,
    )
    return (
        repartition_for_compute(history, SERIES_COL)
        .groupBy(SERIES_COL)
        .agg(*aggregates)
    )


def build_new_days(
    tails: DataFrame, quotes: DataFrame, config: DataFrame, end: date | None = None
) -> DataFrame:
    """Build complete price table rows for the dates after each series' history, up to and including ``end``.

    The risk index has no feed and is forward-filled. ``refused`` flags all rows of a series if any of them violates
    the price contract, since later rows are derived from the invalid one.
    """
    if end is not None:
        quotes = quotes.filter(col(DATE_COL) <= end)
    incoming = align_feeds(
        quotes,
        config.join(tails.select(SERIES_COL, "last_date"), SERIES_COL),
        after="last_date",
    )
    lookback = tails.select(SERIES_COL, "last_row_id", "last_risk", inline("recent"))
    by_series = Window.partitionBy(SERIES_COL)
    combined = repartition_for_compute(
        incoming.unionByName(lookback, allowMissingColumns=True), SERIES_COL
    )
    enriched = with_market_columns(combined).withColumns(
        {
            "risk_index": F.max("last_risk").over(by_series),
            "row_id": F.max("last_row_id").over(by_series)
            + count_if(isnull("last_row_id")).over(series_window()),
            **{
                name: lit(value)
                for name, value in {"event_flag": 0, **NO_EVENT_DEFAULTS}.items()
            },
        }
    )
    new_rows = enriched.filter("last_row_id IS NULL").select(
        *TABLE_SCHEMAS["price_days"]
    )
    return new_rows.withColumn(
        "refused", bool_or(~passes_checks(PRICE_CHECKS)).over(by_series)
    )


def filter_trailing_years(
    history: DataFrame, year_spans: Sequence[int] = (1, 3, 5)
) -> DataFrame:
    """Keep rows within any of ``year_spans`` of their series' last date; ``within_years`` is the shortest match."""
    cases = " ".join(
        f"WHEN {DATE_COL} >= add_months(_last, {-12 * years}) THEN {years}"
        for years in sorted(year_spans)
    )
    with_last_date = history.withColumn(
        "_last", F.max(DATE_COL).over(Window.partitionBy(SERIES_COL))
    )
    return (
        with_last_date.withColumns(to_column_map(within_years=f"CASE {cases} END"))
        .dropna(subset="within_years")
        .drop("_last")
    )
