"""Score feature rows with stored models, entirely inside the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from morrowcast.columns import DATE_COL, FEATURES, SERIES_COL
from morrowcast.functions.models import compile_model, predict_probability
from morrowcast.functions.numeric import all_finite
from morrowcast.operators.dedupe import keep_latest
from morrowcast.operators.groups import pack_features
from morrowcast.operators.skew import ROWS_PER_PART, SALT, salt_hot_keys
from morrowcast.runtime import repartition_for_compute
from morrowcast.sources.tables import MODEL_PARAMETER_FIELDS, require_columns


def select_model_parameters(models: DataFrame, *extra_columns: str) -> DataFrame:
    """Select only the columns a task needs to rebuild the models, plus ``extra_columns``."""
    parameters = [name for name in models.columns if name in MODEL_PARAMETER_FIELDS]
    return models.select(*dict.fromkeys([*extra_columns, "candidate", *parameters]))


def predicted_direction(threshold: float) -> Column:
    """Return 'up' if ``proba_up`` is at least ``threshold``, 'down/flat' if it is lower, and null if it is null."""
    return expr(
        f"CASE WHEN proba_up >= {threshold} THEN 'up' WHEN proba_up < {threshold} THEN 'down/flat' END"
    )


def score(
    df: DataFrame,
    models: DataFrame,
    keys: Sequence[str] = (SERIES_COL,),
    features: Sequence[str] = FEATURES,
    describe: Sequence[str] = (),
) -> DataFrame:
    """Add ``proba_up`` for the feature array ``x``, and the model's ``describe`` columns; null if no model matches.

    ``models`` must have at most one row per key, and ``df`` a bounded number of rows per key.
    """
    compiled_models = models.select(
        *keys, *describe, compile_model(models.columns, features)
    )
    joined = repartition_for_compute(df, *keys).join(
        compiled_models, list(keys), "left"
    )
    return joined.select(
        *df.columns, *describe, predict_probability().alias("proba_up")
    )


def score_by_model_id(
    df: DataFrame,
    versions: DataFrame,
    id_column: str,
    features: Sequence[str] = FEATURES,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Score each row with the version its ``model_id`` references, or null if the id is null.

    Hot keys are salted, so a model can have any number of rows.
    """
    keys = [SERIES_COL, "model_id"]
    scorable = df.dropna(subset="model_id")
    referenced_models = select_model_parameters(versions, *keys).join(
        scorable.select(*keys).distinct(), keys, "left_semi"
    )
    salted_rows, replicated_models = salt_hot_keys(
        scorable, referenced_models, keys, id_column, rows_per_part
    )
    scored = score(salted_rows, replicated_models, [*keys, SALT], features).drop(SALT)
    return scored.unionByName(df.filter("model_id IS NULL"), allowMissingColumns=True)


def get_latest_features(
    features: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each series' latest row whose features are all non-null and finite, packed into the array ``x``."""
    valid = require_columns(features, feature_names, "The rows to score").filter(
        all_finite(*feature_names)
    )
    return keep_latest(pack_features(valid, feature_names), [SERIES_COL], DATE_COL)


def forecast_next_day(
    features: DataFrame, models: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Forecast each series from its latest complete feature row; ``proba_up`` is null if no model can score it."""
    scored = score(
        get_latest_features(features), models, describe=["version_no", "candidate"]
    )
    return scored.select(
        SERIES_COL,
        col(DATE_COL).alias("as_of"),
        "version_no",
        "candidate",
        "proba_up",
        predicted_direction(threshold).alias("direction"),
    )
