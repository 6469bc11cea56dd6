"""Queries on the append-only model registry. An alias resolves to the highest version registered with it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, xxhash64

from morrowcast.columns import CHALLENGER, CHAMPION, SERIES_COL
from morrowcast.functions.expressions import to_column_map, to_aliased_columns, utc_now
from morrowcast.operators.dedupe import keep_latest
from morrowcast.operators.forecasts import SERIES_CANDIDATE, kind
from morrowcast.operators.ordered import with_lag_and_lead, with_running_max
from morrowcast.sources.tables import (
    TABLE_SCHEMAS,
    MODEL_LINEAGE_FIELDS,
    MODEL_PARAMETER_FIELDS,
)

SERIES_ALIAS = [SERIES_COL, "model_alias"]
VERSION_COLUMNS = ["version_no", "model_id", "candidate"]
_VERSION_ORDER = ("version_no", "model_id")


def _promotion_status_expr(candidate_column: str, previous_column: str) -> str:
    return f"IF({candidate_column} = {previous_column}, 'refreshed', 'promoted')"


def get_current_models(versions: DataFrame, alias: str = CHAMPION) -> DataFrame:
    """Return the model that ``alias`` resolves to for each series."""
    return keep_latest(
        versions.filter(col("model_alias") == alias), [SERIES_COL], *_VERSION_ORDER
    )


def get_serving_versions(versions: DataFrame) -> DataFrame:
    """Return the full record of the current version for each series and alias."""
    return keep_latest(
        versions.dropna(subset="model_alias"), SERIES_ALIAS, *_VERSION_ORDER
    )


def get_latest_models(
    versions: DataFrame, candidates: Sequence[str], per_candidate: bool = False
) -> DataFrame:
    """Return each series' latest version among ``candidates``, or one per candidate, regardless of alias."""
    keys = [SERIES_COL, "candidate"] if per_candidate else [SERIES_COL]
    return keep_latest(
        versions.filter(col("candidate").isin(*candidates)), keys, *_VERSION_ORDER
    )


def get_aliases(versions: DataFrame) -> DataFrame:
    """Return the current version and version count for each series and alias, without model parameters."""
    latest = F.max(struct(*VERSION_COLUMNS, "registered_at")).alias("newest")
    grouped = versions.dropna(subset="model_alias").groupBy(*SERIES_ALIAS)
    return grouped.agg(latest, count("*").alias("n_versions")).select(
        *SERIES_ALIAS, "newest.*", "n_versions"
    )


def get_champion_history(versions: DataFrame) -> DataFrame:
    """Return every champion version with the previous champion's candidate and its own replacement time."""
    champions = versions.filter(col("model_alias") == CHAMPION).select(
        SERIES_COL, *VERSION_COLUMNS, "registered_at"
    )
    history = with_lag_and_lead(
        champions,
        [SERIES_COL],
        _VERSION_ORDER,
        {"previous_candidate": "candidate"},
        {"replaced_at": "registered_at"},
    )
    return history.withColumn(
        "status", expr(_promotion_status_expr("candidate", "previous_candidate"))
    )


def with_version_as_of(
    df: DataFrame, versions: DataFrame, time_column: str, id_column: str
) -> DataFrame:
    """As-of join each row to the version its series and alias resolved to at ``time_column``, or nulls if none.

    Rows and registrations are unioned into one timeline, which avoids joining each row to every version of its series.
    """
    referenced_versions = versions.join(
        df.select(*SERIES_ALIAS).distinct(), SERIES_ALIAS, "left_semi"
    )
    registrations = referenced_versions.select(
        *SERIES_ALIAS,
        col("registered_at").alias(time_column),
        struct(*VERSION_COLUMNS).alias("_registered"),
    )
    # Registrations have a null row id and nulls sort first, so a version also applies at its exact registration time.
    timeline = df.unionByName(registrations, allowMissingColumns=True)
    resolved = with_running_max(
        timeline, SERIES_ALIAS, [time_column, id_column], "_registered", "_version"
    )
    return resolved.filter("_registered IS NULL").select(*df.columns, "_version.*")


def with_next_versions(decisions: DataFrame, versions: DataFrame) -> DataFrame:
    """Add each series' next champion and challenger version numbers, and a promoted or refreshed ``status``."""
    champion_expr = f"max(IF(model_alias = '{CHAMPION}', struct({', '.join(VERSION_COLUMNS)}), NULL)).candidate"
    registry_state = versions.groupBy(SERIES_COL).agg(
        *to_aliased_columns(highest="max(version_no)", previous_champion=champion_expr)
    )
    new_columns = to_column_map(
        champion_version="coalesce(highest, 0) + 1",
        challenger_version="coalesce(highest, 0) + 2",
        status=_promotion_status_expr("champion", "previous_champion"),
    )
    return (
        decisions.join(registry_state, SERIES_COL, "left")
        .withColumns(new_columns)
        .drop("highest")
    )


def _to_version_rows(records: DataFrame, *extra_columns: str) -> DataFrame:
    with_metadata = records.withColumns(
        {"model_id": xxhash64(SERIES_COL, "version_no"), "registered_at": utc_now()}
    )
    return with_metadata.select(
        *(TABLE_SCHEMAS["model_versions"] | MODEL_PARAMETER_FIELDS), *extra_columns
    )


def build_initial_versions(fitted: DataFrame, *extra_columns: str) -> DataFrame:
    """Build a standalone registry, without aliases, from one fitted model per series. Keeps ``extra_columns``."""
    return _to_version_rows(
        fitted.withColumns(to_column_map(version_no="1L", model_alias="string(NULL)")),
        *extra_columns,
    )


def build_version_records(decisions: DataFrame, fitted: DataFrame) -> DataFrame:
    """Build champion and challenger records for each versioned decision, with lineage and any ``fitted`` parameters."""
    stack_args = ", ".join(
        f"'{alias}', {alias}, {alias}_version" for alias in (CHAMPION, CHALLENGER)
    )
    lineage = "training_run", "reason AS promotion_reason"
    records = decisions.selectExpr(
        SERIES_COL,
        *lineage,
        f"stack(2, {stack_args}) AS (model_alias, candidate, version_no)",
    )
    parameters = fitted.select(SERIES_COL, "candidate", *MODEL_PARAMETER_FIELDS)
    return _to_version_rows(
        records.join(parameters, SERIES_CANDIDATE, "left").withColumn("kind", kind()),
        *MODEL_LINEAGE_FIELDS,
    )
