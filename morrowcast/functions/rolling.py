"""Backward-looking window expressions over a series. Offsets and window sizes count rows, never calendar days.

The input must have one row per series and date, so the date range bounds every window partition regardless of how
many raw rows a series received.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import expr

from morrowcast.columns import DATE_COL, SERIES_COL


def series_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` (the series by default) and ordered by ascending date."""
    return Window.partitionBy(*(keys or [SERIES_COL])).orderBy(DATE_COL)


def _window_sql(function: str, frame: str = "") -> str:
    return f"{function} OVER (PARTITION BY {SERIES_COL} ORDER BY {DATE_COL} {frame})"


def reverse_row_number() -> Column:
    """Number the rows of each series by descending date, starting at 1 for the latest."""
    return expr(
        f"row_number() OVER (PARTITION BY {SERIES_COL} ORDER BY {DATE_COL} DESC)"
    )


def lag_value(col_name: str, offset: int = 1) -> Column:
    return expr(_window_sql(f"lag({col_name}, {offset})"))


def ahead(col_name: str) -> Column:
    """Return the next row's value (``lead``). Use only for labels and outcomes, to avoid look-ahead bias."""
    return expr(_window_sql(f"lead({col_name})"))


def percent_return(col_name: str) -> Column:
    """Return the percentage change from the previous row. Missing values are not filled first."""
    return expr(
        f"100 * (try_divide({col_name}, {_window_sql(f'lag({col_name})')}) - 1)"
    )


def log_return(col_name: str, offset: int) -> Column:
    return expr(
        f"ln(try_divide({col_name}, {_window_sql(f'lag({col_name}, {offset})')}))"
    )


def lag_difference(col_name: str, offset: int) -> Column:
    return expr(f"{col_name} - {_window_sql(f'lag({col_name}, {offset})')}")


def forward_fill(col_name: str, offset: int = 0) -> Column:
    """Return the last non-null value as of ``offset`` rows before the current row."""
    return expr(
        _window_sql(
            f"last({col_name}, true)",
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND {offset} PRECEDING",
        )
    )


def rolling(agg_func: str, col_name: str, window_size: int) -> Column:
    """Apply an aggregate such as ``stddev_samp`` to the last ``window_size`` values; null if any is missing."""
    frame = f"ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW"
    count = _window_sql(f"count({col_name})", frame)
    value = _window_sql(f"{agg_func}({col_name})", frame)
    return expr(f"IF({count} = {window_size}, nanvl({value}, NULL), NULL)")


def cyclical_encoding(prefix: str, position: str, period: int) -> dict[str, Column]:
    """Encode a position in a cycle as sine and cosine, so that the end of the cycle is adjacent to its start."""
    angle = f"{2 * math.pi}D * ({position}) / {period}"
    return {
        f"{prefix}_sin": expr(f"sin({angle})"),
        f"{prefix}_cos": expr(f"cos({angle})"),
    }
