"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, ordered by ``order_by`` and numbered from 1 in ``rank_no``.

    Spark also applies the limit before the shuffle, so a skewed key does not overload a single task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {n}")


def keep_latest(df: DataFrame, keys: Sequence[str], *arrival: str) -> DataFrame:
    """Return the latest row for each key, ordered by the ``arrival`` columns."""
    return top_n_per_key(df, keys, [desc(name) for name in arrival], 1).drop("rank_no")


def keep_earliest(df: DataFrame, keys: Sequence[str], *arrival: str) -> DataFrame:
    """Return the earliest row for each key, ordered by the ``arrival`` columns."""
    return top_n_per_key(df, keys, arrival, 1).drop("rank_no")
