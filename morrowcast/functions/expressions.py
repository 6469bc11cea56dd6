"""Helpers for building Column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, lit, split, transform


def to_column_map(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a mapping for ``DataFrame.withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant array of strings, such as column names. Values must not contain newlines."""
    return split(lit("\n".join(values)), "\n")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it for every element."""
    return transform(array(value), func)[0]


def utc_now() -> Column:
    """Return the current UTC time as ``timestamp_ntz``, like all stored timestamps, in any session time zone."""
    return expr(
        "timestamp_ntz'1970-01-01' + unix_micros(current_timestamp()) * INTERVAL '0.000001' SECOND"
    )
