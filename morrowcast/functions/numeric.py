"""Null-aware numeric expressions. NaN is treated as missing everywhere, because Spark sorts it above infinity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, when, xxhash64


def all_finite(*col_names: str) -> Column:
    """Return true where all the columns are finite, and false or null otherwise."""
    return expr(
        " AND ".join(f"abs(`{col_name}`) < double('inf')" for col_name in col_names)
    )


def all_present(*col_names: str) -> Column:
    """Return true where none of the columns is null or NaN."""
    return expr(
        " AND ".join(
            f"`{col_name}` IS NOT NULL AND NOT isnan(`{col_name}`)"
            for col_name in col_names
        )
    )


def nan_to_null(col_name: str) -> Column:
    return expr(f"nanvl(`{col_name}`, NULL)")


def clip(value: Column, low: Column, high: Column) -> Column:
    """Clip ``value`` to the bounds. A null bound is ignored, and a null value stays null."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def to_double_array(col_names: Sequence[str]) -> Column:
    """Combine the columns into one array of doubles."""
    return expr(
        f"array({', '.join(f'double(`{col_name}`)' for col_name in col_names)})"
    )


def hashed_uniform(seed: int, *keys: str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1). Unlike ``rand``, this is independent of partitioning."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
