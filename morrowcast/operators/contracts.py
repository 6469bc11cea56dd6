"""Data contracts: checks that are defined once and used both to filter rows and to report violations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import assert_true, col, count, expr, inline

from morrowcast.columns import DATE_COL, FEATURES, TARGET_COLS, SERIES_DATE_KEY
from morrowcast.functions.expressions import to_aliased_columns
from morrowcast.operators.dedupe import top_n_per_key
from morrowcast.sources.tables import ContractError, require_columns


@dataclass(frozen=True)
class Check:
    """A validation rule for one column. ``fails`` is a SQL predicate for violations; a null result counts as a pass."""

    column: str
    name: str
    fails: str


def not_null(column: str, numeric: bool = True) -> Check:
    return Check(
        column,
        "not_null",
        f"{column} IS NULL" + (f" OR isnan({column})" if numeric else ""),
    )


def in_range(
    column: str, low: float, high: float | None = None, low_included: bool = True
) -> Check:
    """Build a check that values lie between ``low`` and ``high``. Null and NaN values pass."""
    too_low = f"{column} {'<' if low_included else '<='} {low}"
    too_high = "false" if high is None else f"{column} > {high} AND NOT isnan({column})"
    return Check(column, "in_range", f"{too_low} OR {too_high}")


def is_finite(column: str) -> Check:
    return Check(column, "finite", f"abs({column}) = double('inf')")


def is_binary(column: str) -> Check:
    return Check(column, "binary", f"{column} NOT IN (0, 1) AND NOT isnan({column})")


# Plausible market ranges: wide enough for real data, narrow enough to catch unit and sign errors.
OWN_PRICE_CHECKS = (not_null("price"), in_range("price", 0, 1000, low_included=False))
PRICE_CHECKS = (
    *OWN_PRICE_CHECKS,
    *(in_range(f"price_lag_{lag}", 0, 1000, low_included=False) for lag in (1, 3, 7)),
    in_range("fx_index", 50, 200),
    in_range("fear_index", 0, 200, low_included=False),
    in_range("price_return", -100, 100, low_included=False),
    in_range("risk_index", 0),
    in_range("price_volatility_7d", 0),
    in_range("price_volatility_30d", 0),
)
EVENT_CHECKS = (
    not_null("event_type", numeric=False),
    not_null("event_severity"),
    in_range("event_severity", 0, 10),
)


def build_feature_checks(features: Sequence[str] = FEATURES) -> tuple[Check, ...]:
    """Build checks that targets and features are not null, features are finite and the label is 0 or 1."""
    return (
        *map(not_null, (*TARGET_COLS, *features)),
        *map(is_finite, features),
        is_binary("label"),
    )


def passes_checks(checks: Sequence[Check]) -> Column:
    """Return a non-null boolean column that is true where a row passes all checks."""
    return expr(f"({' OR '.join(f'({check.fails})' for check in checks)}) IS NOT TRUE")


def failed_checks(checks: Sequence[Check]) -> Column:
    """Return an array of ``(column_name, check_name)`` structs, one for each check that a row fails."""
    failure_exprs = [
        f"IF({check.fails}, named_struct('column_name', '{check.column}', 'check_name', '{check.name}'), NULL)"
        for check in checks
    ]
    return expr(f"array_compact(array({', '.join(failure_exprs)}))")


def find_row_violations(
    df: DataFrame, checks: Sequence[Check], key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per failed check, with the ``key_cols`` of the failing row."""
    return df.filter(~passes_checks(checks)).select(
        *key_cols, inline(failed_checks(checks))
    )


def _to_uniqueness_violations(
    df: DataFrame, key_cols: Sequence[str], column: str
) -> DataFrame:
    return df.select(
        *key_cols, *to_aliased_columns(column_name=f"'{column}'", check_name="'unique'")
    )


def find_record_violations(
    df: DataFrame,
    checks: Sequence[Check],
    id_col: str,
    date_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return all violations in rows with a non-null date, including 'unique' for each duplicate date within a group.

    Duplicates are found by an anti-join against the rows whose date is unique. Joining on the record id avoids skew
    from a heavily duplicated date.
    """
    dated_df = df.filter(f"{date_col} IS NOT NULL")
    key_cols = [*group_cols, id_col]
    unique_df = (
        dated_df.groupBy(*group_cols, date_col)
        .agg(*to_aliased_columns(n="count(*)", **{id_col: f"max({id_col})"}))
        .filter("n = 1")
    )
    duplicates_df = dated_df.join(unique_df.select(id_col), id_col, "left_anti")
    return find_row_violations(dated_df, checks, key_cols).unionByName(
        _to_uniqueness_violations(duplicates_df, key_cols, date_col)
    )


def find_feature_violations(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the violations in a feature table, deduplicated per series and date."""
    require_columns(
        df, [*SERIES_DATE_KEY, *TARGET_COLS, *features], "The feature table"
    )
    duplicates_df = df.groupBy(*SERIES_DATE_KEY).count().filter("count > 1")
    violations_df = find_row_violations(
        df, build_feature_checks(features), SERIES_DATE_KEY
    ).distinct()
    return violations_df.unionByName(
        _to_uniqueness_violations(duplicates_df, SERIES_DATE_KEY, DATE_COL)
    )


def summarize_violations(
    violations_df: DataFrame,
    id_col: str,
    group_cols: Sequence[str],
    n_examples: int = 3,
) -> DataFrame:
    """Count violations per group, column and check, with the lowest failing ids as examples."""
    keys = [*group_cols, "column_name", "check_name"]
    example_exprs = {
        f"example_{n}": f"max(IF(rank_no = {n}, {id_col}, NULL))"
        for n in range(1, n_examples + 1)
    }
    examples_df = (
        top_n_per_key(violations_df, keys, [id_col], n_examples)
        .groupBy(*keys)
        .agg(*to_aliased_columns(**example_exprs))
    )
    return (
        violations_df.groupBy(*keys)
        .agg(count("*").alias("n_failures"))
        .join(examples_df, keys)
    )


def raise_on_violations(violations_df: DataFrame, table_name: str) -> None:
    """Raise a single ``ContractError`` with the violation count per check, if there are any violations."""
    counts = violations_df.groupBy("column_name", "check_name").count().collect()
    if counts:
        details = "; ".join(
            f"{column} {check} ({n})" for column, check, n in sorted(counts)
        )
        raise ContractError(f"{table_name} breaks its contract: {details}")


def with_uniqueness_assertion(
    df: DataFrame, keys: Sequence[str], message: str
) -> DataFrame:
    """Add a lazy assertion that fails on duplicate keys when ``df`` is evaluated, without a separate pass over the data."""
    counted_df = df.withColumn("_copies", count("*").over(Window.partitionBy(*keys)))
    return counted_df.filter(assert_true(col("_copies") == 1, message).isNull()).drop(
        "_copies"
    )
