"""Validation of files against their recorded SHA-256 checksums.

Input files are rows from :func:`morrowcast.sources.raw_files.with_checksums`. Only digests are shuffled, never contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from morrowcast.columns import SERIES_COL
from morrowcast.functions.expressions import (
    to_column_map,
    to_aliased_columns,
    string_array_literal,
)
from morrowcast.sources.deliveries import SIGNATURES, dataset_of


def build_manifest(config_df: DataFrame) -> DataFrame:
    """Unpivot the series config to one row per series and dataset, with its ``recorded`` checksum or null if unknown."""
    stack_args = ", ".join(f"'{dataset}', {dataset}_sha256" for dataset in SIGNATURES)
    return config_df.selectExpr(
        SERIES_COL, f"stack({len(SIGNATURES)}, {stack_args}) AS (dataset, recorded)"
    )


def validate_deliveries(
    files_df: DataFrame, manifest_df: DataFrame, series_df: DataFrame
) -> DataFrame:
    """Return the status of both datasets for each series in ``series_df``, and whether its delivery can be published.

    A dataset is 'missing' or 'ambiguous' unless exactly one ``.csv`` file has its header. That file is 'ok' or a
    'mismatch' against the manifest, or newly 'recorded' if the manifest has no checksum yet.
    """
    join_keys = [SERIES_COL, "dataset"]
    delivered_df = (
        files_df.filter(col("path").endswith(".csv"))
        .select(
            SERIES_COL,
            "path",
            dataset_of(col("head")).alias("dataset"),
            col("sha256").alias("digest"),
        )
        .groupBy(*join_keys)
        .agg(
            *to_aliased_columns(
                n_files="count(*)",
                sha256="IF(count(*) = 1, max(digest), NULL)",
                path="max(path)",
            )
        )
    )
    expected_df = (
        series_df.select(SERIES_COL)
        .distinct()
        .withColumn("dataset", explode(string_array_literal(list(SIGNATURES))))
    )
    status_expr = """CASE
        WHEN n_files = 0 THEN 'missing' WHEN n_files > 1 THEN 'ambiguous'
        WHEN recorded IS NULL THEN 'recorded' WHEN recorded = sha256 THEN 'ok' ELSE 'mismatch' END"""
    return (
        expected_df.join(delivered_df, join_keys, "left")
        .join(manifest_df, join_keys, "left")
        .fillna({"n_files": 0})
        .withColumn("status", expr(status_expr))
        .withColumns(
            to_column_map(
                published=f"bool_and(status IN ('ok', 'recorded')) OVER (PARTITION BY {SERIES_COL})"
            )
        )
        .drop("recorded")
    )


def audit_checksums(files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Report, per manifest series, whether any of its files matches each recorded checksum (null if none is recorded)."""
    file_cols = to_aliased_columns(digest="sha256", files="1L", bytes="length")
    expected_df = manifest_df.select(
        SERIES_COL,
        *to_aliased_columns(
            digest="recorded", **{name: f"dataset = '{name}'" for name in SIGNATURES}
        ),
    )
    digests_df = (
        files_df.select(SERIES_COL, *file_cols)
        .unionByName(expected_df, allowMissingColumns=True)
        .groupBy(SERIES_COL, "digest")
        .agg(
            *to_aliased_columns(
                files="count(files)",
                bytes="sum(bytes)",
                **{name: f"max({name})" for name in SIGNATURES},
            )
        )
    )
    match_exprs = {
        f"{name}_match": f"max(IF({name} AND digest IS NOT NULL, files > 0, NULL))"
        for name in SIGNATURES
    }
    aggregations = to_aliased_columns(
        n_files="sum(files)",
        n_bytes="coalesce(sum(bytes), 0)",
        listed="count(prices) > 0",
        **match_exprs,
    )
    return (
        digests_df.groupBy(SERIES_COL)
        .agg(*aggregations)
        .filter(
            "listed AND (n_files > 0 OR coalesce(prices_match, events_match) IS NOT NULL)"
        )
        .drop("listed")
        .withColumns(
            to_column_map(
                verified="IF(prices_match IS NULL OR events_match IS NULL, NULL, prices_match AND events_match)"
            )
        )
    )
