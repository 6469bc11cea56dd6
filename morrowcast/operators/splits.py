"""Purged walk-forward splits.

Rows are indexed from 0 in date order. Test blocks are consecutive, and a gap separates each from its training rows:
the purge excludes labels that look ahead into the block, and the embargo adds a margin for overlapping features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    expr,
    inline,
    sort_array,
    struct,
    when,
)

from morrowcast.columns import DATE_COL, SERIES_COL
from morrowcast.functions.expressions import to_column_map, to_aliased_columns
from morrowcast.settings import ValidationConfig

RANGE_COLUMNS = ["train_start", "train_end", "test_start", "test_end"]


def is_development(validation: ValidationConfig = ValidationConfig()) -> Column:
    """Return true for dates before ``test_start``, the first day of the out-of-sample period."""
    return expr(f"{DATE_COL} < DATE '{validation.test_start}'")


def profile_periods(
    df: DataFrame, validation: ValidationConfig = ValidationConfig()
) -> DataFrame:
    """Return the row count, date range and class balance of each series' development and out-of-sample periods."""
    period = (
        when(is_development(validation), "development")
        .otherwise("out_of_sample")
        .alias("split_name")
    )
    aggregates = to_aliased_columns(
        n_rows="count(*)",
        first_date=f"min({DATE_COL})",
        last_date=f"max({DATE_COL})",
        up_share="avg(label)",
    )
    return df.groupBy(SERIES_COL, period).agg(*aggregates)


def build_timeline_aggregates(
    validation: ValidationConfig, *value_cols: str
) -> list[Column]:
    """Return aggregates that collect daily rows into a timeline: a sorted ``days`` array and row counts for splitting."""
    return [
        sort_array(collect_list(struct(DATE_COL, *value_cols))).alias("days"),
        count("*").cast("int").alias("n_rows"),
        count_if(is_development(validation)).cast("int").alias("n_development"),
    ]


def build_timelines(
    df: DataFrame, validation: ValidationConfig = ValidationConfig()
) -> DataFrame:
    """Return one row per series with a sorted array of its dates and labels."""
    return df.groupBy(SERIES_COL).agg(*build_timeline_aggregates(validation, "label"))


def has_both_labels(start: str, end: str) -> str:
    """Return a SQL predicate that checks for both up and down labels in a timeline's rows ``[start, end)``."""
    return f"size(array_distinct(slice(days.label, {start} + 1, {end} - {start}))) = 2"


@dataclass(frozen=True)
class SplitSpec:
    """Defines test blocks of ``size`` rows over the range ``[first, stop)``, indexed in the column named by ``number``.

    ``first``, ``size`` and ``stop`` are SQL expressions over a series' ``n_rows`` and ``n_development``. A series
    whose first block would have too few training rows has no blocks.
    """

    validation: ValidationConfig
    number: str
    first: str
    size: str
    stop: str

    @property
    def _possible(self) -> str:
        min_rows = self.validation.gap + self.validation.min_train_rows
        return f"{self.size} > 0 AND {self.stop} > {self.first} AND {self.first} >= {min_rows}"

    @property
    def _ranges(self) -> str:
        train_end = f"start - {self.validation.gap}"
        max_train_rows = self.validation.max_train_rows
        test_starts = f"IF({self._possible}, sequence({self.first}, {self.stop} - 1, {self.size}), array())"
        return f"""transform({test_starts}, (start, place) -> named_struct(
            '{self.number}', place,
            'train_start', {f'greatest({train_end} - {max_train_rows}, 0)' if max_train_rows else 0}, 'train_end', {train_end},
            'test_start', start, 'test_end', least(start + {self.size}, {self.stop})))"""

    def ranges(self) -> Column:
        """Return a timeline's blocks as an array of half-open row ranges."""
        return expr(self._ranges)

    def exist(self) -> Column:
        return expr(self._possible)

    def first_trains_on_both_labels(self) -> Column:
        first_block = f"slice({self._ranges}, 1, 1)"
        return expr(
            f"exists({first_block}, block -> {has_both_labels('block.train_start', 'block.train_end')})"
        )

    def all_have_both_labels(self) -> Column:
        """Return true if a timeline has blocks and every training and test range contains both labels."""
        train_check, test_check = (
            has_both_labels(f"block.{split}_start", f"block.{split}_end")
            for split in ("train", "test")
        )
        return expr(
            f"{self._possible} AND forall({self._ranges}, block -> {train_check} AND {test_check})"
        )

    def table(self, timelines: DataFrame) -> DataFrame:
        """Return one row per series and block with its row ranges."""
        return timelines.select(SERIES_COL, inline(self.ranges()))

    def describe(self) -> Column:
        """Return a timeline's blocks as an array of row counts and date ranges."""
        size_fields = [
            f"'n_{split}', bigint(block.{split}_end - block.{split}_start)"
            for split in ("train", "test")
        ]
        date_fields = [
            f"'{split}_first', days[block.{split}_start].{DATE_COL}, '{split}_last', days[block.{split}_end - 1].{DATE_COL}"
            for split in ("train", "test")
        ]
        fields = ", ".join(
            [f"'{self.number}', block.{self.number}", *size_fields, *date_fields]
        )
        return expr(f"transform({self._ranges}, block -> named_struct({fields}))")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``position`` and the index of its test block, which is null outside all test blocks."""
        window_spec = f"PARTITION BY {SERIES_COL} ORDER BY {DATE_COL}"
        series_window = f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        with_counts = df.withColumns(
            to_column_map(
                position=f"row_number() OVER ({window_spec}) - 1",
                n_rows=f"count(*) {series_window}",
                n_development=f"count_if({DATE_COL} < DATE '{self.validation.test_start}') {series_window}",
            )
        )
        is_test_row = (
            f"{self._possible} AND position >= {self.first} AND position < {self.stop}"
        )
        block_index = (
            f"IF({is_test_row}, int((position - {self.first}) DIV {self.size}), NULL)"
        )
        return with_counts.withColumn(self.number, expr(block_index)).drop(
            "n_rows", "n_development"
        )


def tuning_folds(validation: ValidationConfig = ValidationConfig()) -> SplitSpec:
    """Define equal-sized folds at the end of the development period for hyperparameter tuning."""
    fold_size = str(
        validation.fold_rows or f"int(n_development DIV {validation.tuning_folds + 1})"
    )
    first_row = f"(n_development - {validation.tuning_folds} * {fold_size})"
    return SplitSpec(validation, "fold_no", first_row, fold_size, "n_development")


def refit_windows(validation: ValidationConfig = ValidationConfig()) -> SplitSpec:
    """Split the out-of-sample period into windows; models are refitted before each one."""
    return SplitSpec(
        validation, "window_no", "n_development", str(validation.test_window), "n_rows"
    )


def single_holdout(validation: ValidationConfig = ValidationConfig()) -> SplitSpec:
    """Use the entire out-of-sample period as a single test block."""
    return SplitSpec(
        validation, "window_no", "n_development", "(n_rows - n_development)", "n_rows"
    )
