"""Standalone per-series preprocessing and calibration steps, for inspection and reuse."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from morrowcast.columns import FEATURES, SERIES_COL
from morrowcast.functions.expressions import to_aliased_columns
from morrowcast.functions.numeric import clip
from morrowcast.learners.linear import fit_sigmoid, sigmoid
from morrowcast.learners.preparation import select_features
from morrowcast.operators.forecasts import SERIES_CANDIDATE
from morrowcast.operators.groups import (
    Chunk,
    to_sorted_block,
    table_to_chunk,
    pack_features,
    apply_per_group,
)
from morrowcast.settings import PreprocessingConfig


def compute_vif_elimination_steps(
    df: DataFrame,
    config: PreprocessingConfig = PreprocessingConfig(),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return each feature's elimination step (null if kept) and its VIF at that step (null if infinite), per series."""

    def eliminate_features(table: pa.Table) -> Iterator[Chunk]:
        drop_step, vif = select_features(to_sorted_block(table).x, config)
        yield {
            "feature": pa.array(features),
            "drop_step": pa.array(drop_step, mask=drop_step == 0),
            "vif": pa.array(vif, mask=np.isinf(vif)),
        }

    return apply_per_group(
        pack_features(df, features),
        [SERIES_COL],
        eliminate_features,
        "feature string, drop_step int, vif double",
    )


def get_clipped_features(
    config: PreprocessingConfig = PreprocessingConfig(),
    features: Sequence[str] = FEATURES,
) -> list[str]:
    return [name for name in features if config.clips(name)]


def _compute_bounds(
    df: DataFrame,
    keys: Sequence[str],
    percentile_template: str,
    config: PreprocessingConfig,
    features: Sequence[str],
) -> DataFrame:
    fractions = f"array({config.clip_lower}D, {config.clip_upper}D)"
    names = get_clipped_features(config, features)
    bounds = df.groupBy(*keys).agg(
        *to_aliased_columns(
            n_rows="count(*)",
            **{name: percentile_template.format(name, fractions) for name in names},
        )
    )
    stack_args = ", ".join(f"'{name}', {name}[0], {name}[1]" for name in names)
    return bounds.selectExpr(
        *keys,
        "n_rows",
        f"stack({len(names)}, {stack_args}) AS (feature, clip_low, clip_high)",
    )


def compute_clip_bounds(
    df: DataFrame,
    config: PreprocessingConfig = PreprocessingConfig(),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute the exact clipping percentiles of each series' return features."""
    return _compute_bounds(df, [SERIES_COL], "percentile({}, {})", config, features)


def compute_panel_clip_bounds(
    df: DataFrame,
    config: PreprocessingConfig = PreprocessingConfig(),
    features: Sequence[str] = FEATURES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate the clipping percentiles across all series in one pass, with rank error at most ``1 / accuracy``."""
    return _compute_bounds(
        df, [], f"percentile_approx({{}}, {{}}, {accuracy})", config, features
    ).filter("n_rows > 0")


def winsorize(df: DataFrame, bounds: DataFrame, features: Sequence[str]) -> DataFrame:
    """Clip ``features`` to their series' ``bounds``. Series without bounds are dropped."""
    bound_exprs = {
        f"{name}_{bound}": f"max(IF(feature = '{name}', {bound}, NULL))"
        for name in features
        for bound in ("clip_low", "clip_high")
    }
    clipped = {
        name: clip(col(name), col(f"{name}_clip_low"), col(f"{name}_clip_high"))
        for name in features
    }
    return (
        df.join(
            bounds.groupBy(SERIES_COL).agg(*to_aliased_columns(**bound_exprs)),
            SERIES_COL,
        )
        .withColumns(clipped)
        .drop(*bound_exprs)
    )


def fit_platt_scaling(scored: DataFrame) -> DataFrame:
    """Fit a sigmoid calibrator to each candidate's held-out probabilities, if they vary and both labels occur."""

    def fit_calibrators(candidates: pa.Table) -> Iterator[Chunk]:
        results = []
        for predictions in candidates["days"]:
            score, label = (
                predictions.values.field(name).to_numpy() for name in ("proba", "label")
            )
            slope, intercept = fit_sigmoid(score, label)
            results.append(
                (
                    slope,
                    intercept,
                    np.mean((sigmoid(slope * score + intercept) - label) ** 2),
                )
            )
        yield table_to_chunk(candidates) | dict(
            zip(("slope", "intercept", "brier_after"), np.array(results).T)
        )

    aggregates = to_aliased_columns(
        n_days="count(*)",
        days="sort_array(collect_list(struct(proba, label)))",
        fittable="min(label) < max(label) AND min(proba) < max(proba)",
    )
    fittable = scored.groupBy(*SERIES_CANDIDATE).agg(*aggregates).filter("fittable")
    return apply_per_group(
        fittable,
        [SERIES_COL],
        fit_calibrators,
        "slope double, intercept double, brier_after double",
        ["candidate", "n_days"],
    )
