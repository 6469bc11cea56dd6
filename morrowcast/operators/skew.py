"""Salted joins against a lookup table for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

SALT = "_salt"
ROWS_PER_PART = 200_000

# Caps the broadcast size. Any key beyond this limit holds less than 1/100,000 of the rows and is joined unsalted.
MAX_SPLIT_KEYS = 100_000


def salt_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_col: str,
    rows_per_part: int = ROWS_PER_PART,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides that splits each hot key into buckets of about ``rows_per_part`` rows.

    Only the lookup rows of hot keys are replicated, once per bucket.
    """
    key_hash = xxhash64(*keys).alias("_key")
    bucket_counts = df.groupBy(key_hash).agg(
        expr(f"ceil(count(*) / {rows_per_part}) AS _parts")
    )
    hot_keys = broadcast(
        bucket_counts.filter("_parts > 1")
        .orderBy(desc("_parts"), "_key")
        .limit(MAX_SPLIT_KEYS)
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        joined = side.select("*", key_hash).join(hot_keys, "_key", "left")
        return joined.selectExpr(*side.columns, f"{salt_expr} AS {SALT}")

    n_buckets = "coalesce(_parts, 1L)"
    return add_salt(df, f"pmod(xxhash64({id_col}), {n_buckets})"), add_salt(
        lookup, f"explode(sequence(0L, {n_buckets} - 1))"
    )


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Run a salted inner or left join that distributes the hot keys of ``df`` across multiple tasks."""
    df, lookup = salt_hot_keys(df, lookup, keys, id_col, rows_per_part)
    return df.join(lookup, [*keys, SALT], how).drop(SALT)
