"""Data quality queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from morrowcast.columns import DATE_COL, SERIES_COL
from morrowcast.operators import contracts, quality
from morrowcast.operators.market import build_own_price_history
from morrowcast.plans import dataset
from morrowcast.runtime import materialize
from morrowcast.sources.requests import parse_requests
from morrowcast.sources.tables import read_table
from morrowcast.sources.workspace import Workspace


def validate_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series' raw prices, events and their join pass all validation checks."""
    workspace = Workspace.scratch(spark, data_dir)
    prices_df = workspace.source("price_days")
    events_df = workspace.source("event_timeline")
    return dataset.validate(workspace, prices_df, events_df, strict=False).drop(
        "failed_checks"
    )


def arrival_order_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that arrive out of date order within a series: duplicates, corrections and late-arriving data."""
    return quality.find_out_of_order_rows(read_table(spark, data_dir, "price_days"))


def _find_price_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    prices_df = read_table(spark, data_dir, "price_days")
    return contracts.find_record_violations(
        prices_df, contracts.PRICE_CHECKS, "row_id", DATE_COL, [SERIES_COL]
    )


def raw_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all data contract violations for price and event records that have a date."""
    events_df = read_table(spark, data_dir, "event_timeline")
    event_violations_df = contracts.find_record_violations(
        events_df, contracts.EVENT_CHECKS, "event_id", "event_date"
    )

    def to_common_schema(
        violations_df: DataFrame, table_name: str, id_col: str
    ) -> DataFrame:
        return violations_df.selectExpr(
            f"'{table_name}' AS table_name",
            f"{id_col} AS record_id",
            "column_name",
            "check_name",
        )

    price_violations_df = to_common_schema(
        _find_price_violations(spark, data_dir), "price_days", "row_id"
    )
    return price_violations_df.unionByName(
        to_common_schema(event_violations_df, "event_timeline", "event_id")
    )


def violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price contract violations with counts and first examples per series, column and check."""
    return contracts.summarize_violations(
        materialize(_find_price_violations(spark, data_dir)), "row_id", [SERIES_COL]
    )


def feature_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all data contract violations in the stored feature table."""
    return contracts.find_feature_violations(
        read_table(spark, data_dir, "feature_rows")
    )


def request_feature_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, unknown and non-numeric features in scoring requests."""
    parsed_df = parse_requests(
        read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])
    )
    # Plain `inline` would make Spark parse every request body a second time just to filter out those without errors.
    return parsed_df.selectExpr("request_id", "inline_outer(errors)").dropna(
        subset="error"
    )


def label_alignment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored labels whose next return is missing or inconsistent with the label."""
    return quality.find_misaligned_labels(read_table(spark, data_dir, "feature_rows"))


def derivation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the difference between each supplier's derived columns and our recomputed values.

    A mismatch would cause a discontinuity where new days are appended.
    """
    return quality.compare_derived_columns(
        build_own_price_history(read_table(spark, data_dir, "price_days"))
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw price history: row count, date range, flagged days and most frequent event types."""
    return quality.profile_series(read_table(spark, data_dir, "price_days"))
