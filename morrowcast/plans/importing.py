"""Import user-supplied prices and events from CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, expr, isnull, size, when

from morrowcast.columns import DATE_COL, SERIES_COL, SERIES_DATE_KEY
from morrowcast.functions.expressions import string_array_literal
from morrowcast.functions.text import parse_integer
from morrowcast.operators.contracts import (
    EVENT_CHECKS,
    PRICE_CHECKS,
    not_null,
    passes_checks,
    find_record_violations,
)
from morrowcast.operators.market import with_events
from morrowcast.operators.ordered import with_running_sum
from morrowcast.operators.skew import join_skewed
from morrowcast.runtime import materialize, run_concurrently
from morrowcast.sources.csv_files import SPLIT_BYTES, CsvFiles, list_files
from morrowcast.sources.deliveries import SIGNATURES, typed_records
from morrowcast.sources.folders import Folder
from morrowcast.sources.tables import (
    DERIVED_COLUMNS,
    EVENT_FIELDS,
    LEVEL_COLUMNS,
    ContractError,
)
from morrowcast.sources.workspace import Workspace

PRICE_NUMERIC_TYPES = dict.fromkeys((*LEVEL_COLUMNS, *DERIVED_COLUMNS), "double")

_MAX_FILES_IN_ERROR = 5


def _open_validated_files(
    spark: SparkSession, path: str, required_cols: Sequence[str], split_bytes: int
) -> CsvFiles:
    if not Folder(spark, path).exists:
        raise ContractError(f"{path} does not exist")
    files = CsvFiles(list_files(spark, [path]), split_bytes)
    missing_by_file = files.headers().select(
        "path",
        array_except(string_array_literal(required_cols), "header").alias("missing"),
    )
    worst_files = missing_by_file.orderBy(size("missing").desc(), "path").take(
        _MAX_FILES_IN_ERROR
    )
    if not worst_files:
        raise ContractError(f"{path} holds no data")
    if errors := [
        f"{file} lacks required columns: {', '.join(missing)}"
        for file, missing in worst_files
        if missing
    ]:
        raise ContractError("; ".join(errors))
    return files


def _with_record_id(records: DataFrame, files: CsvFiles, id_col: str) -> DataFrame:
    """Add an ID column ordered by file path, then by record position within the file."""
    file_ranks = with_running_sum(
        files.headers().selectExpr("path", "1 AS one"), [], ["path"], "one", "n"
    ).drop("one")
    return (
        records.join(file_ranks, "path")
        .withColumn(id_col, expr("shiftleft(n - 1, 40) + record_no"))
        .drop("n")
    )


def _read_price_records(
    spark: SparkSession, path: str, default_series: int
) -> DataFrame:
    files = _open_validated_files(spark, path, SIGNATURES["prices"], split_bytes=0)
    records = typed_records(
        files.records(["date", *PRICE_NUMERIC_TYPES, SERIES_COL]),
        PRICE_NUMERIC_TYPES,
        DATE_COL,
    )
    raw_series_id = col("cells")[len(PRICE_NUMERIC_TYPES) + 1]
    series_id = when(raw_series_id.isNull(), default_series).otherwise(
        parse_integer(raw_series_id)
    )
    return materialize(
        _with_record_id(
            records.withColumn(SERIES_COL, series_id).drop("cells"), files, "row_id"
        )
    )


def _read_event_records(spark: SparkSession, path: str) -> DataFrame:
    files = _open_validated_files(spark, path, SIGNATURES["events"], SPLIT_BYTES)
    records = typed_records(
        files.records(["date", *EVENT_FIELDS]), EVENT_FIELDS, "event_date"
    )
    return materialize(_with_record_id(records.drop("cells"), files, "event_id"))


def _with_validity(
    records: DataFrame, checks_passed: Column, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Add ``is_valid``, true for records that pass the checks and have a unique key. Hot keys are salted in the join."""
    duplicate_keys = records.groupBy(*keys).count().filter("count > 1")
    joined = join_skewed(records, duplicate_keys, keys, id_col, "left")
    return joined.select(
        *records.columns, (checks_passed & col("count").isNull()).alias("is_valid")
    )


def import_market(
    workspace: Workspace, price_path: str, event_path: str, default_series: int = 0
) -> DataFrame:
    """Read, validate and join prices and events, and overwrite the ``imported/prices`` and ``imported/events`` tables.

    Each path is a CSV file of any size or a directory of them. A price file without a ``series_id`` column is assigned
    to ``default_series``. Every dated price record is stored and returned, with ``is_valid`` and the valid event for its
    date. Records without a valid date go to ``imported/undated`` and all check violations to ``imported/failed_checks``.
    A missing path or required column raises ``ContractError`` before anything is written.
    """
    spark = workspace.spark
    prices, events = run_concurrently(
        spark,
        lambda: _read_price_records(spark, price_path, default_series),
        lambda: _read_event_records(spark, event_path),
    )
    price_checks = (not_null(SERIES_COL, numeric=False), *PRICE_CHECKS)
    dated_prices = prices.dropna(subset=DATE_COL).select(
        "row_id", *SERIES_DATE_KEY, *PRICE_NUMERIC_TYPES
    )
    dated_events = events.dropna(subset="event_date").select(
        "event_id", "event_date", *EVENT_FIELDS
    )
    flagged_prices = _with_validity(
        dated_prices, passes_checks(price_checks), SERIES_DATE_KEY, "row_id"
    )
    valid_events = _with_validity(
        dated_events, passes_checks(EVENT_CHECKS), ["event_date"], "event_id"
    ).filter("is_valid")
    valid_events = materialize(valid_events.drop("is_valid"))

    def with_location(
        violations: DataFrame, records: DataFrame, id_col: str
    ) -> DataFrame:
        return records.join(violations, id_col).select(
            "path", "record_no", "column_name", "check_name"
        )

    def find_undated(records: DataFrame, date_col: str) -> DataFrame:
        return records.filter(isnull(date_col)).select("path", "record_no", "date_text")

    price_violations = with_location(
        find_record_violations(prices, price_checks, "row_id", DATE_COL, [SERIES_COL]),
        prices,
        "row_id",
    )
    event_violations = with_location(
        find_record_violations(events, EVENT_CHECKS, "event_id", "event_date"),
        events,
        "event_id",
    )
    imported_prices, *_ = workspace.publish(
        {
            "imported/prices": with_events(flagged_prices, valid_events).select(
                *flagged_prices.columns, *EVENT_FIELDS
            ),
            "imported/events": valid_events,
            "imported/undated": find_undated(prices, DATE_COL).union(
                find_undated(events, "event_date")
            ),
            "imported/failed_checks": price_violations.union(event_violations),
        }
    )
    return imported_prices
