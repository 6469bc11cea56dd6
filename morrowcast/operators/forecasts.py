"""Prediction formats: wide for storage, with one ``proba_<candidate>`` column per candidate, and long for analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, when

from morrowcast.columns import (
    BASELINES,
    CANDIDATES,
    TARGET_COLS,
    SERIES_COL,
    SERIES_DATE_KEY,
)
from morrowcast.functions.expressions import to_aliased_columns, string_array_literal
from morrowcast.functions.numeric import all_present
from morrowcast.runtime import repartition_for_compute

SERIES_CANDIDATE = [SERIES_COL, "candidate"]
_DAY_COLUMNS = [*SERIES_DATE_KEY, "window_no", *TARGET_COLS]
_PROBA_PREFIX = "proba_"


def is_baseline() -> Column:
    return col("candidate").isin(*BASELINES)


def kind() -> Column:
    """Return a column that classifies each row's candidate as 'model' or 'baseline'."""
    return when(is_baseline(), "baseline").otherwise("model").alias("kind")


def candidate_order() -> Column:
    """Return the position of each row's candidate in ``CANDIDATES``, for use as a tiebreaker."""
    return array_position(string_array_literal(CANDIDATES), col("candidate"))


def _get_probability_columns(wide_df: DataFrame) -> list[str]:
    return [name for name in wide_df.columns if name.startswith(_PROBA_PREFIX)]


def to_long(wide_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot to one row per day and candidate. Uses ``stack`` because, unlike ``unpivot``, it preserves partitioning."""
    proba_cols = _get_probability_columns(wide_df)
    stack_args = ", ".join(
        f"'{name.removeprefix(_PROBA_PREFIX)}', {name}" for name in proba_cols
    )
    return wide_df.selectExpr(
        *_DAY_COLUMNS,
        *extra_cols,
        f"stack({len(proba_cols)}, {stack_args}) AS (candidate, proba)",
    )


def to_wide(long_df: DataFrame, candidates: Sequence[str] = CANDIDATES) -> DataFrame:
    """Pivot to one row per series and day. Targets are taken from whichever candidate rows have them."""
    proba_exprs = {
        f"{_PROBA_PREFIX}{name}": f"max(IF(candidate = '{name}', proba, NULL))"
        for name in candidates
    }
    target_aggs = to_aliased_columns(
        window_no="max(window_no)",
        label="int(max(label))",
        next_return="max(next_return)",
    )
    return long_df.groupBy(*SERIES_DATE_KEY).agg(
        *target_aggs, *to_aliased_columns(**proba_exprs)
    )


def get_complete_days(predictions_df: DataFrame) -> DataFrame:
    """Return the predictions that have all targets and probabilities, deduplicated by series and date."""
    return predictions_df.filter(
        all_present(*TARGET_COLS, *_get_probability_columns(predictions_df))
    ).dropDuplicates(SERIES_DATE_KEY)


def get_scored_days(predictions_df: DataFrame, min_per_label: int = 0) -> DataFrame:
    """Return the complete, deduplicated predictions in long format.

    Series with fewer than ``min_per_label`` days of either label are excluded. The result is partitioned by series,
    so downstream computations per series and candidate need no further shuffle.
    """
    complete_df = repartition_for_compute(get_complete_days(predictions_df), SERIES_COL)
    if min_per_label:
        label_counts = ", ".join(
            f"count_if(label = {label}) OVER (PARTITION BY {SERIES_COL})"
            for label in (0, 1)
        )
        complete_df = complete_df.withColumn(
            "rarer", expr(f"least({label_counts})")
        ).filter(f"rarer >= {min_per_label}")
    return to_long(complete_df)
