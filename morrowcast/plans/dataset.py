"""Build, validate and store the training dataset from raw prices and events."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, year

from morrowcast.columns import DATE_COL, SERIES_COL
from morrowcast.operators.contracts import (
    EVENT_CHECKS,
    PRICE_CHECKS,
    raise_on_violations,
    find_feature_violations,
)
from morrowcast.operators.features import build_dataset, get_feature_columns
from morrowcast.operators.market import build_price_history, find_rejected_rows
from morrowcast.operators.quality import summarize_validation
from morrowcast.runtime import materialize, run_concurrently
from morrowcast.settings import DEFAULT_SETTINGS, Settings
from morrowcast.sources.tables import ContractError, require_columns
from morrowcast.sources.workspace import Workspace

# The feature table is partitioned by calendar year.
YEAR = "year"

_FAILURE_CONDITIONS = {
    "invalid rows": "invalid_rows > 0",
    "repeated dates": "repeated_dates > 0",
    "merge changes the row count": "merged_rows != n_rows",
    "invalid events": "invalid_events > 0",
    "incomplete coverage": "NOT coverage_ok",
}


def validate(
    workspace: Workspace,
    prices: DataFrame,
    events: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = True,
) -> DataFrame:
    """Write per-series check results to ``validation.json``. If ``strict``, then raise one error listing any failures."""
    require_columns(
        prices,
        dict.fromkeys([DATE_COL, *(check.column for check in PRICE_CHECKS)]),
        "The price table",
    )
    require_columns(
        events,
        dict.fromkeys(["event_date", *(check.column for check in EVENT_CHECKS)]),
        "The event table",
    )
    failure_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in _FAILURE_CONDITIONS.items()
    )
    summary = summarize_validation(prices, events, settings.coverage)
    summary = summary.withColumn(
        "failed_checks", expr(f"array_compact(array({failure_exprs}))")
    )
    summary = workspace.table("validation.json").replace(summary)
    if strict:
        counts = (
            summary.select(explode("failed_checks").alias("check"))
            .groupBy("check")
            .count()
        )
        if failures := [
            f"{check} ({n} series)" for check, n in sorted(counts.collect())
        ]:
            raise ContractError(f"Raw data failed: {'; '.join(failures)}")
    return summary


def read_unvalidated_features(
    workspace: Workspace, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Read the feature table, optionally filtered to ``[since, before)``. Year partitions outside the range are pruned."""
    df = workspace.table("features").read()
    if since:
        df = df.filter((col(YEAR) >= since.year) & (col(DATE_COL) >= since))
    if before:
        df = df.filter(
            (col(YEAR) <= (before - timedelta(days=1)).year) & (col(DATE_COL) < before)
        )
    return df.drop(YEAR)


def read_features(
    workspace: Workspace, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Read features with :func:`read_unvalidated_features` and validate them against their data contract."""
    df = read_unvalidated_features(workspace, since, before)
    raise_on_violations(
        find_feature_violations(df, get_feature_columns(df)), "The stored feature table"
    )
    return df


def write_features(workspace: Workspace, df: DataFrame) -> None:
    """Overwrite the ``features`` table. Rebalancing writes one file for a small year partition and many for a large one."""
    by_year = (
        df.withColumn(YEAR, year(DATE_COL))
        .hint("rebalance", YEAR)
        .sortWithinPartitions(YEAR, SERIES_COL, DATE_COL)
    )
    workspace.table("features").replace(by_year, partition_by=[YEAR])


def featurize(workspace: Workspace, prices: DataFrame, events: DataFrame) -> DataFrame:
    """Rebuild and return the ``features`` table. Invalid and superseded input rows are quarantined."""
    event_keys = [SERIES_COL] if SERIES_COL in events.columns else []

    def build_and_write_features() -> DataFrame:
        dataset = materialize(build_dataset(build_price_history(prices), events))
        raise_on_violations(find_feature_violations(dataset), "The new feature table")
        write_features(workspace, dataset)
        return read_features(workspace)

    def quarantine_rejected_rows() -> None:
        workspace.publish(
            {
                "quarantine/prices": find_rejected_rows(
                    prices, PRICE_CHECKS, "row_id", DATE_COL, [SERIES_COL]
                ),
                "quarantine/events": find_rejected_rows(
                    events, EVENT_CHECKS, "event_id", "event_date", event_keys
                ),
            }
        )

    return run_concurrently(
        workspace.spark, build_and_write_features, quarantine_rejected_rows
    )[0]
